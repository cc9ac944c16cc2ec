"""Keep each patient's mutation history as streaming state, aggregated for feature building.

A micro-batch reads and writes state only for the patients it contains, however long the stream has
run. A history has one `VafStats` entry per vocabulary term seen for the patient, plus three summary
entries, so its size is bounded by the vocabulary. Out-of-vocabulary terms only contribute to the
distinct counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hemarisk.cluster import ship_package, union_all
from hemarisk.functions.numbers import zero_if_undefined
from hemarisk.operators.features import FeatureLayout
from hemarisk.operators.terms import (
    CLONAL_VAF,
    MUTATION_KINDS,
    TOTAL,
    explode_term_mentions,
)
from hemarisk.streaming.runner import deduplicate_stream

# Reserved keys for the summary entries. Per-term entries are keyed by feature position.
_ALL_ROWS, _GENES, _EFFECTS = 0, -1, -2

_VAF_STATS_SCHEMA = (
    "key int, n_rows bigint, n_measured bigint, n_clonal bigint,"
    " total double, squares double, lowest double, highest double"
)
# Each column incurs a conversion per patient, so the stats are packed into a single binary value.
_STATE_DTYPE = np.dtype("<i4, <i8, <i8, <i8, <f8, <f8, <f8, <f8")


class VafStats(NamedTuple):
    """Row counts and allele fraction statistics; `squares` is the sum of squared deviations."""

    key: int
    n_rows: int
    n_measured: int
    n_clonal: int
    total: float
    squares: float
    lowest: float
    highest: float

    def merged(self, other: VafStats) -> VafStats:
        """Combine two partial aggregates (Chan, Golub and LeVeque 1983)."""
        n_measured = self.n_measured + other.n_measured
        sum_sq_dev = self.squares + other.squares
        if self.n_measured and other.n_measured:
            delta = self.total / self.n_measured - other.total / other.n_measured
            sum_sq_dev += (
                delta * delta * (self.n_measured * other.n_measured / n_measured)
            )
        return VafStats(
            key=self.key,
            n_rows=self.n_rows + other.n_rows,
            n_measured=n_measured,
            n_clonal=self.n_clonal + other.n_clonal,
            total=self.total + other.total,
            squares=sum_sq_dev,
            lowest=min(self.lowest, other.lowest),
            highest=max(self.highest, other.highest),
        )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to limit shuffle skew, since custom state has no partial aggregation."""
    for batch in batches:
        table = pa.table(batch).append_column(
            "clonal", pc.greater(batch["vaf"], CLONAL_VAF)
        )
        vaf_aggs = [
            ("vaf", name) for name in ("count", "sum", "variance", "min", "max")
        ]
        grouped = table.group_by(["id", "key"], use_threads=False)
        aggregated = grouped.aggregate(
            [([], "count_all"), ("clonal", "sum"), *vaf_aggs]
        )
        columns = VafStats(
            key=aggregated["key"],
            n_rows=aggregated["count_all"],
            n_measured=aggregated["vaf_count"],
            n_clonal=aggregated["clonal_sum"].fill_null(0).cast(pa.int64()),
            total=aggregated["vaf_sum"].fill_null(0),
            squares=pc.multiply(
                aggregated["vaf_variance"], aggregated["vaf_count"]
            ).fill_null(0),
            lowest=aggregated["vaf_min"].fill_null(math.inf),
            highest=aggregated["vaf_max"].fill_null(-math.inf),
        )
        packed = np.rec.fromarrays(
            [column.to_numpy() for column in columns], _STATE_DTYPE
        )
        serialized = pa.array(
            np.frombuffer(packed, f"V{_STATE_DTYPE.itemsize}").tolist(), pa.binary()
        )
        yield from pa.table({"id": aggregated["id"], "tally": serialized}).to_batches()


def _update_history_state(
    patient: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    history = {
        stats[0]: VafStats(*stats) for stats in (state.get[0] if state.exists else ())
    }
    for pdf in arrived:
        for stats in map(
            VafStats._make, np.frombuffer(b"".join(pdf["tally"]), _STATE_DTYPE).tolist()
        ):
            history[stats.key] = (
                history[stats.key].merged(stats) if stats.key in history else stats
            )
    state.update((list(map(tuple, history.values())),))
    yield pd.DataFrame(
        {"id": patient, "tallies": [list(map(VafStats._asdict, history.values()))]}
    )


def _build_keyed_mentions(mutations: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return an (`id`, `key`, `vaf`) row for each aggregate that a mutation contributes to."""
    indexed_mentions = layout.vocabulary.locate(
        explode_term_mentions(mutations, [TOTAL, *MUTATION_KINDS]), "left"
    )
    key = F.when(F.col("kind") == TOTAL, _ALL_ROWS).otherwise(layout.counting_position)
    keyed_mentions = indexed_mentions.select(
        "id", key.cast("int").alias("key"), "vaf"
    ).dropna(subset="key")
    distinct_terms = deduplicate_stream(
        explode_term_mentions(mutations, ["gene", "effect"]).drop("vaf")
    )
    keyed_distinct_terms = distinct_terms.selectExpr(
        "id", f"if(kind = 'gene', {_GENES}, {_EFFECTS}) AS key"
    )
    return union_all([keyed_mentions, keyed_distinct_terms])


def stream_history_updates(mutations: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return a stream of cumulative statistics (`tallies`) for each id with new mutations."""
    ship_package(mutations.sparkSession)
    partial_stats = _build_keyed_mentions(mutations, layout).mapInArrow(
        _preaggregate_batches, "id string, tally binary"
    )
    state_schema = f"tallies array<struct<{_VAF_STATS_SCHEMA}>>"
    return partial_stats.groupBy("id").applyInPandasWithState(
        _update_history_state,
        f"id string, {state_schema}",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def build_history_features(patients: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Build `features` from clinical rows already joined with their `tallies`."""

    def build_stats_expr(key: int) -> str:
        return f"get(filter(tallies, tally -> tally.key = {key}), 0)"

    term_stats = F.transform(
        F.expr(f"filter(tallies, tally -> tally.key > {_ALL_ROWS})"),
        lambda term: F.struct(
            term["key"].alias("key"),
            term["n_rows"].cast("double").alias("n_rows"),
            zero_if_undefined(F.when(term["n_measured"] > 0, term["highest"])).alias(
                "vaf"
            ),
        ),
    )
    stddev_expr = "sqrt(try_divide(whole.squares, whole.n_measured - 1))"
    summaries = patients.withColumns(
        {"whole": F.expr(build_stats_expr(_ALL_ROWS)), "counted": term_stats}
    )
    summaries = summaries.selectExpr(
        "* EXCEPT (tallies, whole)",
        "whole.n_rows AS n_mutations",
        f"{build_stats_expr(_GENES)}.n_rows AS n_unique_genes",
        f"{build_stats_expr(_EFFECTS)}.n_rows AS n_distinct_effects",
        "try_divide(whole.total, whole.n_measured) AS mean_vaf",
        "if(whole.n_measured > 0, whole.highest, NULL) AS max_vaf",
        f"if(whole.lowest < whole.highest, {stddev_expr}, 0D) AS std_vaf",
        "if(whole.n_measured > 0, whole.lowest, NULL) AS min_vaf",
        "whole.n_clonal AS n_clonal",
        "whole.n_measured - whole.n_clonal AS n_subclonal",
    )
    return layout.build_from_summaries(summaries)
