"""Feature extraction from ISCN karyotype strings, such as `45,XY,-7,del(5)(q13)[12]/46,XY`.

The patterns are deliberately lenient: they match anywhere in the lowercased string, so free text
and malformed notation still produce features.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemarisk.functions.text import DIGIT, SPACE, WORD, strip_space

# ISCN patterns for each abnormality type. The capture group holds the affected chromosomes.
STRUCTURAL = rf"((?:del|inv|add|der|dup)\({WORD}++)\)"
ISOCHROMOSOME = rf"(?:i|idic)\(({WORD}++)\)"
TRANSLOCATION = r"t\(([^)]++)\)"
MONOSOMY = rf"(?:\A|[,/]|{SPACE})-({DIGIT}++)"
TRISOMY = rf"\+({DIGIT}++)"
SEX_LOSS = r"-([xy])"
REARRANGEMENT = r"(?:del|inv|t|dup|add|ins|der)\("
NORMAL_FIRST_CLONE = rf"\A{SPACE}*+46,(?:xx|xy)(?:\[{DIGIT}++\])?{SPACE}*+(?:/|\z)"

# Per-clone patterns: the trailing cell count and the leading chromosome count or range.
CELL_COUNT = r"\[(?:cp)?([0-9]{1,6})\]\z"
CHROMOSOME_COUNT = r"\A([0-9]{1,6})(?:[-~]([0-9]{1,6}))?,"
NORMAL_CLONE = rf"\A46,(?:xx|xy){CELL_COUNT}"
DIPLOID = 46

# A karyotype is complex if it has at least this many abnormalities.
MIN_COMPLEX_ABNORMALITIES = 3

KARYOTYPE_FEATURES = (
    "cyto_missing",
    "cyto_n_clones",
    "cyto_n_abn",
    "cyto_normal",
    "cyto_complex",
)


def _extract_matches(karyotype: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(karyotype), F.lit(pattern), 1)


def _add_prefix(prefix: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))


def structural_tokens(karyotype: Column) -> Column:
    """Extract deletion, inversion, addition, derivative and duplication tokens.

    For example, `del(5)(q13)` becomes `del_5`.
    """
    matches = _extract_matches(karyotype, STRUCTURAL)
    return F.transform(matches, lambda match: F.translate(match, "(", "_"))


def isochromosome_tokens(karyotype: Column) -> Column:
    """Extract isochromosome tokens: `i(17)` and `idic(17)` both become `iso_17`."""
    return _add_prefix("iso_", _extract_matches(karyotype, ISOCHROMOSOME))


def translocation_tokens(karyotype: Column) -> Column:
    """Extract translocation tokens, with the partner chromosomes sorted lexicographically.

    For example, `t(8;21)` and `t(21;8)` both become `t_21_8`.
    """

    def normalize_partners(match: Column) -> Column:
        return F.array_join(
            F.sort_array(F.regexp_extract_all(match, F.lit(f"{WORD}++"), 0)), "_"
        )

    partners = F.transform(
        _extract_matches(karyotype, TRANSLOCATION), normalize_partners
    )
    return _add_prefix("t_", F.array_remove(partners, ""))


def aneuploidy_tokens(karyotype: Column) -> Column:
    """Extract monosomy and trisomy tokens: `-7` becomes `mono_7` and `+8` becomes `tri_8`."""
    return F.concat(
        _add_prefix("mono_", _extract_matches(karyotype, MONOSOMY)),
        _add_prefix("tri_", _extract_matches(karyotype, TRISOMY)),
    )


def sex_loss_tokens(karyotype: Column) -> Column:
    """Extract sex chromosome loss tokens: `-Y` becomes `loss_y` and `-X` becomes `loss_x`."""
    return _add_prefix("loss_", _extract_matches(karyotype, SEX_LOSS))


def karyotype_tokens(karyotype: Column) -> Column:
    """Return the distinct abnormality tokens across all clones, or null for null input."""
    return F.array_distinct(
        F.concat(
            structural_tokens(karyotype),
            isochromosome_tokens(karyotype),
            translocation_tokens(karyotype),
            aneuploidy_tokens(karyotype),
            sex_loss_tokens(karyotype),
        )
    )


def has_loss_or_deletion(chromosome: Column, tokens: Column) -> Column:
    """Check `karyotype_tokens` output for loss of the chromosome or a deletion on either arm."""
    name = F.lower(strip_space(chromosome))

    def is_loss_token(token: Column) -> Column:
        exact_tokens = (
            F.concat(F.lit(prefix), name) for prefix in ("mono_", "loss_", "del_")
        )
        p_prefix, q_prefix = (F.concat(F.lit("del_"), name, F.lit(arm)) for arm in "pq")
        return (
            token.isin(*exact_tokens)
            | token.startswith(p_prefix)
            | token.startswith(q_prefix)
        )

    return F.coalesce(F.exists(tokens, is_loss_token), F.lit(False))


def clone_count(karyotype: Column) -> Column:
    """Count the slash-separated clones, including empty ones."""
    return F.coalesce(F.regexp_count(karyotype, F.lit("/")) + 1, F.lit(0))


def abnormality_count(karyotype: Column) -> Column:
    """Count rearrangements, losses and gains across all clones, including duplicates."""
    pattern = F.lit("|".join((REARRANGEMENT, MONOSOMY, TRISOMY)))
    return F.coalesce(F.regexp_count(F.lower(karyotype), pattern), F.lit(0))


def is_normal(karyotype: Column) -> Column:
    """Check whether the first clone is a plain 46,XX or 46,XY, ignoring later clones."""
    return F.coalesce(F.lower(karyotype).rlike(NORMAL_FIRST_CLONE), F.lit(False))


def is_complex(karyotype: Column) -> Column:
    return abnormality_count(karyotype) >= MIN_COMPLEX_ABNORMALITIES


def karyotype_features(karyotype: Column) -> list[Column]:
    """Return the `KARYOTYPE_FEATURES` columns, cast to integers."""
    values = (
        karyotype.isNull(),
        clone_count(karyotype),
        abnormality_count(karyotype),
        is_normal(karyotype),
        is_complex(karyotype),
    )
    return [
        value.cast("int").alias(name) for name, value in zip(KARYOTYPE_FEATURES, values)
    ]


def karyotype_group(karyotype: Column) -> Column:
    """Classify a karyotype as `missing`, `complex`, `normal` or `other`, checked in that order."""
    return (
        F.when(karyotype.isNull(), "missing")
        .when(is_complex(karyotype), "complex")
        .when(is_normal(karyotype), "normal")
        .otherwise("other")
    )


def is_monosomal(karyotype: Column) -> Column:
    """Check for at least two distinct monosomies, or one plus a structural rearrangement."""
    n_monosomies = F.size(F.array_distinct(_extract_matches(karyotype, MONOSOMY)))
    has_rearrangement = F.lower(karyotype).rlike(REARRANGEMENT).cast("int")
    return F.coalesce(n_monosomies + has_rearrangement >= 2, F.lit(False))


def parse_clones(karyotype: Column) -> Column:
    """Parse a karyotype into an array with one struct per clone.

    Each struct holds the cell count (`cells`), a `normal` flag, and the minimum (`fewest`) and
    maximum (`most`) chromosome counts.
    """

    def parse_clone(clone: Column) -> Column:
        def extract_int(pattern: str, group: int) -> Column:
            return F.nullif(F.regexp_extract(clone, pattern, group), F.lit("")).cast(
                "bigint"
            )

        chromosome_counts = extract_int(CHROMOSOME_COUNT, 1), extract_int(
            CHROMOSOME_COUNT, 2
        )
        return F.struct(
            F.coalesce(extract_int(CELL_COUNT, 1), F.lit(0)).alias("cells"),
            clone.rlike(NORMAL_CLONE).alias("normal"),
            F.least(*chromosome_counts).alias("fewest"),
            F.greatest(*chromosome_counts).alias("most"),
        )

    raw_clones = F.split(F.lower(F.coalesce(karyotype, F.lit(""))), "/")
    return F.transform(F.transform(raw_clones, strip_space), parse_clone)


def clone_burden(clones: Column) -> list[Column]:
    """Compute cell counts, the abnormal fraction and ploidy flags from `parse_clones` output."""

    def sum_cells(subset: Column) -> Column:
        return F.aggregate(
            subset["cells"], F.lit(0).cast("bigint"), lambda total, n: total + n
        )

    n_cells = sum_cells(clones)
    n_abnormal = sum_cells(F.filter(clones, lambda clone: ~clone["normal"]))
    flags = {
        "hypodiploid": F.array_min(clones["most"]) < DIPLOID,
        "hyperdiploid": F.array_max(clones["fewest"]) > DIPLOID,
    }
    return [
        n_cells.alias("n_cells"),
        n_abnormal.alias("n_abnormal_cells"),
        F.try_divide(n_abnormal, n_cells).alias("abnormal_fraction"),
        *(F.when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
    ]
