"""Univariate Cox proportional hazards models, one per gene, with carrier status as the feature.

The cost of a pass scales with the number of carriers rather than with genes times death times.
Only the few genes that are common in a risk set are evaluated at every death time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hemarisk.cluster import create_small_df
from hemarisk.models.blocks import BlockDataset, RiskSets, Slice, exclusive_prefix_sums
from hemarisk.operators.statistics import NO_FOLD

# Number of per-gene models fitted together in the same passes.
GENES_PER_BATCH = 1024
TOLERANCE = 1e-9

# Risk set sizes within a band differ by at most `BAND_RATIO`, and carriers of a rare gene make up
# at most `RARE_FRACTION` of each. Every series term is then less than 1/8 of the previous one, so
# the truncation error after `SERIES_TERMS` terms is negligible.
BAND_RATIO = 1.25
RARE_FRACTION = 1 / 16
SERIES_TERMS = 18

_SCHEMA = "position int, n_carriers bigint, n_deaths bigint, hazard_ratio double, std_error double"


def _count_carriers(part: Slice) -> Iterator:
    for block in part.blocks:
        features = block.features
        deaths = np.bincount(
            features.columns[block.event[features.rows]], minlength=features.width
        )
        yield ("counts", part.number), (
            features.n_rows,
            features.column_lengths,
            deaths,
        )


class _TimeBand(NamedTuple):
    """Consecutive death times in descending order, with a set of genes and their hazard `ratios`.

    `carriers` counts each gene's carriers at risk before the band. For each additional carrier,
    `genes` and `times` give the gene and the risk set entry time, sorted by gene and then by time.
    """

    at_risk: np.ndarray
    deaths: np.ndarray
    ratios: np.ndarray
    carriers: np.ndarray
    genes: np.ndarray
    times: np.ndarray

    def of_genes(self, gene_mask: np.ndarray) -> _TimeBand:
        entry_mask = gene_mask[self.genes]
        return self._replace(
            ratios=self.ratios[gene_mask],
            carriers=self.carriers[gene_mask],
            genes=(np.cumsum(gene_mask) - 1)[self.genes[entry_mask]],
            times=self.times[entry_mask],
        )

    def sums_by_time(self) -> np.ndarray:
        """Return the expected number of carrier deaths and its variance for each gene."""
        entry_counts = np.zeros((len(self.deaths), len(self.ratios)))
        np.add.at(entry_counts, (self.times, self.genes), 1)
        n_carriers = self.carriers + entry_counts.cumsum(axis=0)
        prob = (
            n_carriers
            * self.ratios
            / (self.at_risk[:, None] - n_carriers + n_carriers * self.ratios)
        )
        return np.array([self.deaths @ prob, self.deaths @ (prob * (1 - prob))])

    def sums_by_stretch(self) -> np.ndarray:
        """Compute `sums_by_time` for rare genes, with a term per interval of constant carrier count.

        Within an interval, the carriers' fraction of the hazard is a geometric series in the risk
        set size's relative deviation from the band midpoint. All genes share one table of prefix
        sums of its powers.
        """
        n_genes = len(self.ratios)
        midpoint = (self.at_risk[0] + self.at_risk[-1]) / 2
        powers = np.vander(1 - self.at_risk / midpoint, SERIES_TERMS, increasing=True)
        prefix_sums = np.cumulative_sum(
            self.deaths[:, None] * powers, axis=0, include_initial=True
        )

        offsets = np.searchsorted(self.genes, np.arange(n_genes + 1))
        genes = np.insert(self.genes, offsets[:-1], np.arange(n_genes))
        starts = np.insert(self.times, offsets[:-1], 0)
        stops = np.insert(self.times, offsets[1:], len(self.deaths))
        n_carriers = (
            self.carriers[genes] + np.arange(len(genes)) - offsets[genes] - genes
        )
        hazard = n_carriers * self.ratios[genes]
        total_hazard = midpoint - n_carriers + hazard
        terms = prefix_sums[stops] - prefix_sums[starts]
        terms *= np.vander(midpoint / total_hazard, SERIES_TERMS, increasing=True)
        expected = hazard / total_hazard * terms.sum(axis=1)
        squares = (hazard / total_hazard) ** 2 * (
            terms @ np.arange(1, SERIES_TERMS + 1)
        )
        return np.array(
            [
                np.bincount(genes, sums, n_genes)
                for sums in (expected, expected - squares)
            ]
        )


def _sum_expected(
    later: tuple[np.ndarray, ...], coefficients: np.ndarray, part: Slice
) -> Iterator:
    risk_sets = RiskSets(later[0][part.number])
    carriers = later[1][part.number]
    ratios = np.exp(coefficients)
    sums = np.zeros((2, len(coefficients)))
    for block in part.blocks:
        features = block.features
        deaths = block.deaths[NO_FOLD]
        at_risk = risk_sets.totals(block, np.ones(features.n_rows))
        genes = features.columns
        times = np.searchsorted(block.n_at_risk, features.rows, side="right")
        _, starts = np.unique(np.log(at_risk) // np.log(BAND_RATIO), return_index=True)
        carriers_at_risk = carriers
        for start, stop in pairwise([*starts, len(deaths)]):
            in_band = (times >= start) & (times < stop)
            span = slice(start, stop)
            entries = genes[in_band], times[in_band] - start
            band = _TimeBand(
                at_risk[span], deaths[span], ratios, carriers_at_risk, *entries
            )
            carriers_at_risk = carriers_at_risk + np.bincount(
                band.genes, minlength=len(ratios)
            )
            is_rare = carriers_at_risk <= RARE_FRACTION * at_risk[start]
            sums[:, is_rare] += band.of_genes(is_rare).sums_by_stretch()
            sums[:, ~is_rare] += band.of_genes(~is_rare).sums_by_time()
        carriers = carriers + features.column_lengths
    yield "expected", tuple(sums)


def _fit_batch(blocks: BlockDataset, penalty: float) -> tuple[np.ndarray, ...]:
    """Fit a batch of genes. Risk sets are fixed, so per-slice prefix counts are computed once."""
    patients, carriers, deaths = blocks.by_slice(blocks.run(_count_carriers), "counts")
    prefix_counts = exclusive_prefix_sums(patients), exclusive_prefix_sums(carriers)
    observed = deaths.sum(axis=0)
    coefficients = np.zeros(len(observed))
    low = np.full_like(coefficients, -np.inf)
    high = np.full_like(coefficients, np.inf)
    while True:
        expected, variance = blocks.run(
            partial(_sum_expected, prefix_counts, coefficients)
        )["expected"]
        curvature = variance + penalty
        step = (observed - expected - penalty * coefficients) / curvature
        low = np.where(step > 0, coefficients, low)
        high = np.where(step < 0, coefficients, high)
        unconverged = (np.abs(step) > TOLERANCE) & (high - low > TOLERANCE)
        if not unconverged.any():
            return carriers.sum(axis=0), observed, np.exp(coefficients), curvature**-0.5
        # Newton steps can overshoot, so clip them and bisect if they would leave the bracket.
        step = step.clip(-2, 2)
        step = np.where(
            np.abs(step) < high - low, step, np.copysign((high - low) / 2, step)
        )
        coefficients = coefficients + step * unconverged


def carrier_hazard_ratios(
    patients: DataFrame, n_genes: int, penalty: float = 1.0
) -> DataFrame:
    """Return the carrier count, carrier deaths and hazard ratio for each gene position.

    `std_error` is the standard error of the log hazard ratio. `patients` is a materialized table
    with a survival label and `features` set to 1 for each gene the patient carries.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, to keep every hazard ratio finite"
        )
    patients, n_patients = patients.selectExpr("*", "0 AS fold"), patients.count()
    rows = []
    for start in range(0, n_genes, GENES_PER_BATCH):
        genes = np.arange(start, min(start + GENES_PER_BATCH, n_genes)) + 1
        if n_patients:
            with BlockDataset.pack(
                patients, n_patients, genes, [NO_FOLD], None, 10_000
            ) as blocks:
                rows += zip(genes, *_fit_batch(blocks, penalty))
        else:
            rows += [(gene, 0, 0, 1.0, penalty**-0.5) for gene in genes]
    return create_small_df(patients.sparkSession, rows, _SCHEMA)
