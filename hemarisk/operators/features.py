"""Feature table with one vector per patient, using a layout defined by the training vocabulary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, ship_package, create_small_df
from hemarisk.functions.karyotype import KARYOTYPE_FEATURES, karyotype_features
from hemarisk.functions.labs import LAB_FEATURES, lab_features
from hemarisk.functions.numbers import zero_if_undefined
from hemarisk.functions.vectors import dense_array, rebatch, to_dense_lists
from hemarisk.operators.mutations import (
    SUMMARY_FEATURES,
    summary_aggregates,
    summary_features,
)
from hemarisk.operators.terms import build_patient_terms, extract_token_terms
from hemarisk.operators.vocabulary import Thresholds, Vocabulary, fit_vocabulary
from hemarisk.sources.store import Store

# Feature families, in vector order.
FAMILIES = (
    "labs",
    "karyotype",
    "token",
    "summary",
    "gene_has",
    "gene_cnt",
    "gene_vaf",
    "effect",
    "pair",
    "chromosome",
)
FIXED_FAMILIES = {
    "labs": LAB_FEATURES,
    "karyotype": KARYOTYPE_FEATURES,
    "summary": SUMMARY_FEATURES,
}

# Families with one feature per vocabulary term, mapped to (term kind, feature name format).
TERM_FAMILIES = {
    "token": ("token", "cyto_%s"),
    "gene_has": ("gene", "has_%s"),
    "gene_cnt": ("gene", "cnt_%s"),
    "gene_vaf": ("gene", "vaf_%s"),
    "effect": ("effect", "eff_%s"),
    "pair": ("pair", "comut_%s_%s"),
    "chromosome": ("chromosome", "chr_%s_muts"),
}

# Beyond this many columns, query planning takes longer than execution.
MAX_COLUMNS = 20_000

# Number of vectors densified per batch.
SPELLED_ROWS = 512


class FeatureLayout:
    """Names, positions and values of the features defined by a vocabulary.

    Features are addressed by position, never by column name: terms may differ only by case or
    contain arbitrary characters, and the query plan should not grow with the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        widths = {family: len(names) for family, names in FIXED_FAMILIES.items()}
        widths |= {
            family: vocabulary.sizes[kind]
            for family, (kind, _) in TERM_FAMILIES.items()
        }
        *offsets, self.width = accumulate(
            (widths[family] for family in FAMILIES), initial=0
        )
        self.offsets = dict(zip(FAMILIES, offsets))

    @classmethod
    def fit(
        cls,
        clinical: DataFrame,
        mutations: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ) -> FeatureLayout:
        """Fit the layout on a training cohort."""
        return cls(
            fit_vocabulary(
                build_patient_terms(clinical, mutations), thresholds, mutations
            )
        )

    def save(self, store: Store) -> None:
        """Save the feature names and the vocabulary, which determines the layout."""
        self.vocabulary.save(store)
        store.table("feature_names").replace(self.names())

    def names(self) -> DataFrame:
        """Return one `(position, feature)` row per feature."""
        terms = self.vocabulary.terms
        fixed_names = [
            (self.offsets[family] + position, name)
            for family, names in FIXED_FAMILIES.items()
            for position, name in enumerate(names, 1)
        ]
        stack_args = ", ".join(
            f"'{kind}', position + {self.offsets[family]}, format_string('{name_format}', term, term2)"
            for family, (kind, name_format) in TERM_FAMILIES.items()
        )
        term_names = terms.selectExpr(
            "kind",
            f"stack({len(TERM_FAMILIES)}, {stack_args}) AS (family_kind, place, feature)",
        ).where("kind = family_kind")
        return create_small_df(
            terms.sparkSession, fixed_names, "position int, feature string"
        ).union(term_names.select("place", "feature"))

    def build(self, clinical: DataFrame, mutations: DataFrame | None) -> DataFrame:
        """Build the `features` vector for every patient in the clinical table."""
        return self.build_from_terms(clinical, build_patient_terms(clinical, mutations))

    def build_from_terms(
        self, clinical: DataFrame, terms: DataFrame, keep_cols: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Build `features` from precomputed `build_patient_terms` output, retaining `keep_cols`."""
        return self._assemble(
            clinical.join(self._gather_terms(terms), "id", "left"), keep_cols
        )

    def build_from_summaries(self, patients: DataFrame) -> DataFrame:
        """Build `features` from clinical rows that include mutation totals and `counted` terms."""
        tokens = self.vocabulary.locate(extract_token_terms(patients))
        tokens = tokens.withColumn("key", self.counting_position).groupBy("id")
        tokens = tokens.agg(
            F.expr("collect_list((key, 1D AS n_rows, 0D AS vaf)) AS tokens")
        )
        term_counts = F.expr("concat(counted, coalesce(tokens, array()))")
        return self._assemble(
            patients.join(tokens, "id", "left").withColumn("counted", term_counts)
        )

    @property
    def counting_position(self) -> Column:
        """The vector position of the row-count feature for a term matched to the vocabulary."""
        offset_cases = " ".join(
            f"WHEN '{TERM_FAMILIES[family][0]}' THEN {self.offsets[family]}"
            for family in ("token", "gene_cnt", "effect", "chromosome")
        )
        return F.expr(f"position + CASE kind {offset_cases} END")

    def _assemble(
        self, patients: DataFrame, keep_cols: Sequence[str] = ("id",)
    ) -> DataFrame:
        offset = self.offsets["gene_cnt"]
        n_genes = self.vocabulary.sizes["gene"]
        is_gene = f"found.key - {offset} BETWEEN 1 AND {n_genes}"
        return (
            patients.withColumn("counted", F.expr("coalesce(counted, array())"))
            .withColumn("carried", F.expr(f"filter(counted, found -> {is_gene})"))
            .withColumn(
                "genes", F.expr(f"transform(carried.key, key -> key - {offset})")
            )
            .withColumn("pairs", self.vocabulary.pair_positions("genes"))
            .select(*keep_cols, self._vector)
        )

    def _gather_terms(self, terms: DataFrame) -> DataFrame:
        """Aggregate each id's mutation totals and `counted` terms, keyed by `counting_position`.

        Only vocabulary terms are collected, so each patient's list is bounded by the vector width.
        """
        entry = F.struct(
            self.counting_position.alias("key"),
            F.expr("double(coalesce(n_rows, 1)) AS n_rows"),
            zero_if_undefined(F.col("max_vaf")).alias("vaf"),
        )
        term_counts = F.collect_list(F.when(F.isnotnull("position"), entry)).alias(
            "counted"
        )
        indexed_terms = self.vocabulary.locate(terms, "left")
        return indexed_terms.groupBy("id").agg(*summary_aggregates(), term_counts)

    @cached_property
    def _vector(self) -> Column:
        """The sparse vector expression, built from each family's positions and values."""

        def build_fixed_entries(
            family: str, values: Sequence[Column]
        ) -> tuple[Column, Column]:
            start = self.offsets[family] + 1
            positions = F.expr(f"sequence({start}, {start + len(values) - 1})")
            return positions, F.array(*values).cast("array<double>")

        def build_sparse_entries(
            family: str, positions_col: str, values: str | None = None
        ) -> tuple[Column, Column]:
            positions = F.expr(
                f"transform({positions_col}, place -> place + {self.offsets[family]})"
            )
            return positions, F.expr(
                values or f"array_repeat(1D, size({positions_col}))"
            )

        positions, values = zip(
            build_fixed_entries("labs", lab_features()),
            build_fixed_entries("karyotype", karyotype_features(F.col("cytogenetics"))),
            build_fixed_entries("summary", summary_features()),
            (F.col("counted.key"), F.col("counted.n_rows")),
            build_sparse_entries("gene_has", "genes"),
            build_sparse_entries("gene_vaf", "genes", "carried.vaf"),
            build_sparse_entries("pair", "pairs"),
        )
        return F.map_from_arrays(F.concat(*positions), F.concat(*values)).alias(
            "features"
        )


def explode_nonzero_values(df: DataFrame) -> DataFrame:
    """Return one `(…, position, value)` row per patient and null or non-zero feature."""
    entries = df.select("*", F.explode_outer("features").alias("position", "value"))
    return entries.drop("features").where(
        "position IS NOT NULL AND value IS DISTINCT FROM 0"
    )


def with_feature_names(values_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add the feature name to `(…, position, value)` rows."""
    joined_df = values_df.join(
        broadcast_if_small(layout.names(), layout.width), "position"
    )
    return joined_df.select(*values_df.drop("value").columns, "feature", "value")


def densify_features(df: DataFrame, width: int) -> DataFrame:
    """Convert `features` from a sparse map to a dense array of length `width`."""
    ship_package(df.sparkSession)
    index = df.columns.index("features")
    schema = df.withColumn("features", F.lit(None).cast("array<double>")).schema

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, width, SPELLED_ROWS):
            yield batch.set_column(
                index, "features", to_dense_lists(batch.column(index), width)
            )

    return df.mapInArrow(densify_batches, schema)


def explode_dense_nonzero_values(df: DataFrame) -> DataFrame:
    """Like `explode_nonzero_values`, but for the dense arrays produced by `densify_features`."""
    entries = df.select("*", F.posexplode("features").alias("position", "value"))
    nonzero_entries = entries.drop("features").where("value IS DISTINCT FROM 0")
    return nonzero_entries.withColumn("position", F.col("position") + 1)


def expand_feature_columns(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Expand `features` into one column per feature.

    Spark column names are case-insensitive, so colliding names get a `#<position>` suffix.
    """
    if layout.width > MAX_COLUMNS:
        raise ValueError(
            f"{layout.width} features are too many for columns; keep them as vectors"
        )
    names = [row.feature for row in sorted(layout.names().collect())]
    name_counts = Counter(name.lower() for name in names)
    names = [
        n if name_counts[n.lower()] == 1 else f"{n}#{i}" for i, n in enumerate(names, 1)
    ]
    other_cols = df.drop("features").columns
    feature_exprs = (f"features[{index}]" for index in range(layout.width))
    return (
        densify_features(df, layout.width)
        .selectExpr(*other_cols, *feature_exprs)
        .toDF(*other_cols, *names)
    )


def pivot_terms(
    patients: DataFrame,
    indexed_terms: DataFrame,
    width: int,
    value_cols: Mapping[str, Column],
) -> DataFrame:
    """Build a dense array per patient for each of `value_cols`, filling missing positions with 0.

    `indexed_terms` must have at most one row per id and `position`, which bounds each collected
    list by `width`.
    """
    entry = F.struct(
        F.col("position").alias("key"),
        *(v.alias(name) for name, v in value_cols.items()),
    )
    patient_entries = indexed_terms.groupBy("id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return (
        patients.select("id")
        .join(patient_entries, "id", "left")
        .withColumn("entries", F.expr("coalesce(entries, array())"))
        .select(
            "id",
            *(dense_array("entries", width, name).alias(name) for name in value_cols),
        )
    )


def describe_features(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute per-feature counts, total, mean and population standard deviation, including zeros."""
    by_feature = explode_nonzero_values(df.select("features")).groupBy("position")
    nonzero_stats = by_feature.agg(
        F.expr("count_if(value IS NULL) AS n_missing"),
        F.expr("count(value) AS n_nonzero"),
        F.expr("sum(value) AS total"),
        F.expr("if(min(value) = max(value), 0D, var_pop(value)) AS nonzero_variance"),
    )
    feature_stats = layout.names().join(nonzero_stats, "position", "left").fillna(0)
    feature_stats = feature_stats.withColumn(
        "n_patients", F.lit(df.count()).cast("bigint")
    )
    density = "try_divide(n_nonzero, n_patients - n_missing)"
    nonzero_mean = "total / greatest(n_nonzero, 1)"
    return feature_stats.selectExpr(
        "* EXCEPT (nonzero_variance)",
        "try_divide(total, n_patients - n_missing) AS mean",
        f"sqrt({density} * (nonzero_variance + (1 - {density}) * pow({nonzero_mean}, 2))) AS sd",
    )
