"""License detection: MinHash LSH retrieves candidate templates and exact containment verifies them.

Texts are split into shingle windows with 50% overlap, and templates into half-window chunks, so any
chunk that occurs lies within some window. Its Jaccard similarity with that window then has a known
lower bound, which `choose_lsh_bands` uses to reach the target collision probability. Short notices
get many narrow bands, while long ones get fewer false positives (Zhu et al. 2016).

Nearby colliding windows are merged into one span, and containment is computed by set intersection.
Only built-in Spark expressions are used, and the template table can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import (
    broadcast_if_small,
    materialize,
    create_small_df,
    ensure_min_partitions,
)
from hemarisk.llm.columns import index_range, let, ngrams, or_empty, row_key
from hemarisk.llm.license_texts import TEMPLATES

SHINGLE_WORDS = 3
CHUNK_SIZE = 8
WINDOW_SIZE = 2 * CHUNK_SIZE
N_HASHES = 144

# Bits per shingle and maximum size of the bitmap filter that cheaply rejects shingles found in no
# template. A more saturated bitmap only lets more false-positive windows through.
BITS_PER_SHINGLE = 1024
MAX_BITS = 2**24

# Matches a three-word shingle that ends within a version number.
VERSION_PATTERN = r" (?:version|v) [0-9]+$|^(?:version|v) [0-9]+ [0-9]+$"


class LshBands(NamedTuple):
    rows: int
    count: int


def choose_lsh_bands(
    chunk_size: int, min_containment: float, recall: float
) -> LshBands:
    """Return the widest bands that reach `recall` for windows with `min_containment` of a chunk."""
    min_overlap = math.ceil(min_containment * chunk_size)
    jaccard = min_overlap / (WINDOW_SIZE + chunk_size - min_overlap)
    for rows in range(CHUNK_SIZE, 0, -1):
        n_bands = math.ceil(math.log1p(-recall) / math.log1p(-(jaccard**rows)))
        if rows * n_bands <= N_HASHES:
            return LshBands(rows, n_bands)
    raise ValueError(
        f"{N_HASHES} hashes cannot give recall {recall} to {chunk_size} shingles"
    )


def shingles(text: Column | str, encode: Callable[..., Column] = F.xxhash64) -> Column:
    """Hash every three-word shingle in order, ignoring case and punctuation."""
    words = F.regexp_extract_all(F.lower(or_empty(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
    return let(words, lambda tokens: ngrams(tokens, SHINGLE_WORDS, encode))


def _slice_array(array: Column, start: Column, length: Column) -> Column:
    return F.transform(
        index_range(F.least(length, F.size(array) - start)), lambda i: array[start + i]
    )


def _hash_if_version(*words: Column) -> Column:
    return F.when(F.concat_ws(" ", *words).rlike(VERSION_PATTERN), F.xxhash64(*words))


def _build_bitmap_filter(chunks: DataFrame, n_bits: int) -> Callable[[Column], Column]:
    """Build an approximate membership test for the chunks' `shingles`, with no false negatives."""
    bits = chunks.select(F.explode("shingles")).select(
        F.pmod("col", F.lit(n_bits)).alias("bit")
    )
    masks = bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    words = dict.fromkeys(range(n_bits // 64), 0) | dict(masks.collect())
    bitmap = F.from_json(F.lit(str(list(words.values()))), "array<bigint>")

    def might_contain(shingle: Column) -> Column:
        word = bitmap[F.shiftright(F.pmod(shingle, F.lit(n_bits)), 6).cast("int")]
        return F.bit_get(word, shingle.bitwiseAND(63).cast("int")) == 1

    return might_contain


def _band_keys(window: Column, band_configs: Iterable[LshBands]) -> Column:
    """Return one key per band of the window's MinHash signature, for each band configuration."""

    def minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform(window, lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_bands(signature: Column, bands: LshBands) -> Column:
        def hash_band(band: Column) -> Column:
            return F.xxhash64(
                band, *(signature[band * bands.rows + r] for r in range(bands.rows))
            )

        return F.transform(index_range(F.lit(bands.count)), hash_band)

    signature = F.transform(index_range(F.lit(N_HASHES)), minhash)
    return let(
        signature,
        lambda sig: F.concat(*(hash_bands(sig, bands) for bands in band_configs)),
    )


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return templates for the standard notices and SPDX lines of common licenses."""
    return create_small_df(spark, TEMPLATES, "license string, text string")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read one template per file in `folder`, using the file name without `.txt` as the license."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(folder, wholetext=True).select(
        name, F.col("value").alias("text")
    )


class LicenseScanner:
    """Scans documents for `templates`, each a `license` and a `text` of at least three words.

    A template of any length matches a span of text that contains at least `min_containment` of its
    distinct shingles and the same fraction of its version shingles. If they appear in template
    order, the template is retrieved with a probability of at least `recall`.
    """

    def __init__(
        self, templates: DataFrame, min_containment: float = 0.8, recall: float = 0.9999
    ):
        self.min_containment = min_containment
        self._bands = [
            choose_lsh_bands(size + 1, min_containment, recall)
            for size in range(CHUNK_SIZE)
        ]
        distinct_templates = templates.select("license", "text").distinct()
        templates = materialize(
            distinct_templates.withColumn("run", shingles("text")).select(
                F.xxhash64("license", "text").alias("template"),
                *("license", "run"),
                F.array_distinct(
                    F.array_compact(shingles("text", _hash_if_version))
                ).alias("version"),
                F.ceil(F.size("run") / min_containment).cast("int").alias("reach"),
            )
        )
        min_shingles, n_shingles = templates.agg(
            F.min(F.size("run")), F.sum(F.size("run"))
        ).first()
        if not min_shingles:
            raise ValueError("there must be templates, of 3 words or more each")
        # Eight shingles take about as much memory as one row.
        self._templates = broadcast_if_small(templates, n_shingles // 8)

        def extract_chunk(start: Column) -> Column:
            start = F.greatest(F.least(start, F.size("run") - CHUNK_SIZE), F.lit(0))
            return F.array_distinct(
                _slice_array(F.col("run"), start, F.lit(CHUNK_SIZE))
            )

        chunk = F.explode(
            F.transform(index_range(F.size("run"), CHUNK_SIZE), extract_chunk)
        ).alias("shingles")
        chunks = ensure_min_partitions(materialize(templates.select("template", chunk)))
        n_bits = min(MAX_BITS, BITS_PER_SHINGLE * n_shingles)
        self._is_known = _build_bitmap_filter(chunks, n_bits)
        self._is_of_short_piece = _build_bitmap_filter(
            chunks.where(F.size("shingles") < CHUNK_SIZE), n_bits
        )
        size = F.size("shingles")
        hashes = F.col("shingles")
        keys = (
            F.when(size == n, _band_keys(hashes, [b]))
            for n, b in enumerate(self._bands, 1)
        )
        index = chunks.select("template", F.explode(F.coalesce(*keys)).alias("band"))
        index = materialize(index.distinct())
        self._index = broadcast_if_small(index, index.count())

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, sorted `licenses` and all `matches` for each row of `docs`.

        A match has a `license`, its exact `containment`, the template's `n_shingles`, and the
        zero-based `first_word` and `last_word` that it covers. Only the best match per template is
        reported, with ties going to the earliest. Similar templates can match the same span, and a
        license may mention others, so `licenses` excludes a match that overlaps a higher-scoring
        one. The score is the number of template shingles found minus the number missing.

        Null or empty texts have no matches. Texts are never truncated. Null and duplicate ids keep
        their own rows, other columns are ignored, and empty input returns an empty result.
        """
        keyed = docs.select(row_key("text").alias("key"), "text")
        candidates = materialize(self._retrieve(keyed))
        # Four candidates take about as much memory as one row.
        size_in_rows = (
            candidates.agg(F.sum(1 + F.size("candidates") / 4)).first()[0] or 0
        )
        matched = materialize(
            self._verify(
                keyed.join(broadcast_if_small(candidates, size_in_rows), "key")
            )
        )
        matches = F.coalesce("matches", F.array())
        return (
            keyed.select("key")
            .join(matched, "key", "left")
            .select(
                "key.doc_id",
                _select_best_licenses(matches).alias("licenses"),
                matches.alias("matches"),
            )
        )

    def _retrieve(self, docs: DataFrame) -> DataFrame:
        """Return `candidates` per document `key`: each a `template` and a span it may match."""
        # Among configs with equal rows per band, the one with the most bands covers all their keys.
        band_configs = {bands.rows: bands for bands in sorted(self._bands)}.values()
        windows = docs.select("key", F.inline(let(shingles("text"), self._windows)))
        first_starts, last_starts = (
            f"filter(starts, (s, i) -> nvl(abs(get(starts, i + {n}) - s) > reach + {WINDOW_SIZE}, true))"
            for n in (-1, 1)
        )
        span = f"(template, greatest(a - reach, 0) AS start, b + {WINDOW_SIZE} + reach AS stop)"
        return (
            windows.withColumn(
                "band", F.explode(_band_keys(F.col("window"), band_configs))
            )
            .join(self._index, "band")
            .groupBy("key", "template")
            .agg(F.sort_array(F.collect_set("start")).alias("starts"))
            .join(self._templates.select("template", "reach"), "template")
            .selectExpr(
                "key",
                f"zip_with({first_starts}, {last_starts}, (a, b) -> {span}) AS stretches",
            )
            .groupBy("key")
            .agg(F.flatten(F.collect_list("stretches")).alias("candidates"))
        )

    def _windows(self, hashes: Column) -> Column:
        """Build a text's windows, pruning those with too few known shingles to match any chunk."""
        hits = F.transform(
            hashes,
            lambda shingle, i: F.when(self._is_known(shingle), i - i % CHUNK_SIZE),
        )
        hits = F.array_compact(hits)
        starts = F.transform(
            hits, lambda i: F.array(F.greatest(i - CHUNK_SIZE, F.lit(0)), i)
        )
        windows = F.transform(
            F.array_distinct(F.flatten(starts)),
            lambda i: F.struct(
                i.alias("start"),
                _slice_array(hashes, i, F.lit(WINDOW_SIZE)).alias("window"),
            ),
        )

        def may_collide(candidate: Column) -> Column:
            n_known = F.size(F.filter(candidate["window"], self._is_known))
            meets_threshold = n_known >= math.ceil(self.min_containment * CHUNK_SIZE)
            return meets_threshold | F.exists(
                candidate["window"], self._is_of_short_piece
            )

        return F.filter(windows, may_collide)

    def _verify(self, docs: DataFrame) -> DataFrame:
        """Check exact containment and return `matches` per `key`, keeping each template's best."""

        def extract_spans(hashes: Column) -> Column:
            return F.transform(
                "candidates",
                lambda c: c.withField(
                    "held", _slice_array(hashes, c.start, c.stop - c.start)
                ),
            )

        from_end = (
            "array_position(reverse(held), array_intersect(reverse(held), common)[0])"
        )
        match = (
            "(license, containment, n_shingles,"
            " int(start + array_position(held, common[0]) - 1) AS first_word,"
            f" int(start + size(held) - {from_end} + {SHINGLE_WORDS - 1}) AS last_word)"
        )
        return (
            docs.select("key", F.inline(let(shingles("text"), extract_spans)))
            .join(self._templates, "template")
            .withColumn("common", F.array_intersect("held", "run"))
            .withColumn("n_shingles", F.size(F.array_distinct("run")))
            .withColumn("containment", F.size("common") / F.col("n_shingles"))
            .where(F.col("containment") >= self.min_containment)
            .withColumn("n_version", F.size(F.array_intersect("version", "common")))
            .where(F.col("n_version") >= self.min_containment * F.size("version"))
            .groupBy("key", "template")
            .agg(F.expr(f"max_by({match}, (containment, -start)) AS match"))
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        )


def _select_best_licenses(matches: Column) -> Column:
    def score(match: Column) -> Column:
        return F.round((2 * match["containment"] - 1) * match["n_shingles"])

    def is_suppressed(match: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlap_start = F.greatest(match["first_word"], other["first_word"])
            overlaps = overlap_start <= F.least(match["last_word"], other["last_word"])
            return overlaps & (score(other) > score(match))

        return F.exists(matches, suppresses)

    return F.sort_array(
        F.array_distinct(F.filter(matches, lambda m: ~is_suppressed(m))["license"])
    )
