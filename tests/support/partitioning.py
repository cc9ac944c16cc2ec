import pytest
from hemarisk.models import blocks, carriers, cox, likelihood
from hemarisk.operators import statistics, thresholds, vocabulary

SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
