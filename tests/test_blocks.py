from hemarisk.operators.statistics import NO_FOLD
from tests.support.cohorts import simulate_cohort, training_set
from tests.support.costs import run_with_stage_metrics


def test_small_aggregation_over_twelve_slices_runs_in_one_stage(spark, monkeypatch):
    def count_rows(factor, partition):
        return (("n", (factor * len(block.time),)) for block in partition.blocks)

    monkeypatch.setattr("hemarisk.models.blocks.SLICE_ROWS", 50)
    with training_set(spark, simulate_cohort(600)).blocks(
        [NO_FOLD], None, 1000
    ) as blocks:
        sums, stages = run_with_stage_metrics(
            spark, lambda: blocks.rerun(count_rows, 2)
        )
    assert (blocks.n_slices, sums["n"][0], len(stages)) == (12, 1200, 1)
