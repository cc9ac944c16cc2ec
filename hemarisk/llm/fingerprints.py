"""I-Match fingerprints (Chowdhury et al. 2002) with randomized lexicons (Kolcz et al. 2004).

Very common terms say little about a document and very rare ones are mostly typos, so the lexicon
keeps terms within an inverse document frequency (IDF) range. A signature is the hash of a text's
sorted, distinct lexicon terms. Changing one term changes it, so additional signatures use random
subsets of the lexicon: smaller subsets tolerate larger edits. A final signature hashes all of the
text's terms, to distinguish short texts with few lexicon terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize
from hemarisk.llm.batches import (
    IS_TERM_SEPARATOR,
    pack_hash_lists,
    prepare_workers,
    sorted_distinct,
    iter_text_slices,
    unpack_lists,
    word_hashes,
)
from hemarisk.llm.columns import row_key
from hemarisk.operators.lookup import join_skewed_lookup

# Fraction of the lexicon sampled for each signature, from 1 down to about 0.001.
LEXICON_FRACTIONS = tuple(0.75**k for k in range(24))

# Broadcast lexicons of up to this many 8-byte terms; use a join for larger ones.
MAX_BROADCAST_TERMS = 5_000_000

EMPTY_SIGNATURE = 0


def _iter_term_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's distinct terms as sorted 64-bit hashes."""
    for _, chunk in iter_text_slices(texts):
        hashes, bounds = word_hashes(pc.utf8_lower(chunk), IS_TERM_SEPARATOR)
        yield from (
            sorted_distinct(hashes[a:b].view(np.int64)) for a, b in pairwise(bounds)
        )


def _term_hashes(text: Column | str) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_distinct_terms(texts: pa.Array) -> pa.Array:
        return pack_hash_lists(list(_iter_term_sets(texts)))

    return hash_distinct_terms(text)


@dataclass
class Lexicon:
    """Hashed `terms` used for fingerprinting, with their document frequencies in `n_uses`.

    Text is lowercased and split into terms on non-alphanumeric ASCII characters.
    """

    terms: DataFrame
    shares: tuple[float, ...] = LEXICON_FRACTIONS
    seed: int = 0

    @classmethod
    def fit(
        cls, docs: DataFrame, min_idf: float = 2.3, max_idf: float = 9.2
    ) -> Lexicon:
        """Build a lexicon of the terms with an IDF between `min_idf` and `max_idf`, inclusive.

        IDF is ln(document count / document frequency). The defaults keep terms found in about 1 in
        10 to 1 in 10,000 documents. Every row counts, including duplicates and rows with null text.
        """
        prepare_workers(docs.sparkSession)
        n_docs = docs.count()
        in_idf_range = F.col("n_uses").between(
            n_docs / math.exp(max_idf), n_docs / math.exp(min_idf)
        )
        terms = docs.select(F.explode(_term_hashes("text")).alias("term"))
        return cls(
            materialize(
                terms.groupBy("term")
                .agg(F.count("*").alias("n_uses"))
                .where(in_idf_range)
            )
        )

    def with_fingerprints(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace `output` with an array holding one signature per lexicon subset.

        A final element hashes all of the text's terms. Identical texts get identical fingerprints.
        A subset with none of the text's terms yields `EMPTY_SIGNATURE`, so every signature has that
        value if the text is null or only whitespace and ASCII punctuation. Text is never truncated.
        Rows and other columns are preserved regardless of id; empty input produces empty output.
        """
        if self._broadcast is not None:
            return docs.withColumn(output, self._signer()(text))

        keyed_docs = docs.select(F.struct("*").alias("row"), row_key(text).alias("key"))
        terms = keyed_docs.select(
            "key", F.explode(_term_hashes(F.col("row")[text])).alias("term")
        )
        matched_terms = join_skewed_lookup(
            terms, self.terms, ["term"], salt_by="key"
        ).groupBy("key")
        matched_terms = matched_terms.agg(
            F.sort_array(F.collect_set("term")).alias("known")
        )
        keyed_docs = keyed_docs.join(matched_terms, "key", "left")
        output_row = F.col("row").withField(
            output, self._signer()(F.col("row")[text], "known")
        )
        return keyed_docs.select(output_row.alias("row")).select("row.*")

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.terms.count() > MAX_BROADCAST_TERMS:
            return None
        terms = np.sort(self.terms.select("term").toArrow()["term"].to_numpy())
        return self.terms.sparkSession.sparkContext.broadcast(terms)

    def _signer(self):
        """Build the fingerprint UDF.

        It takes the text and, if the lexicon is not broadcast, the text's lexicon terms.
        """
        broadcast_lexicon = self._broadcast
        multipliers = np.random.SeedSequence(self.seed).generate_state(
            len(self.shares), np.uint64
        )
        thresholds = np.array(
            [min(int(fraction * 2**64), 2**64 - 1) for fraction in self.shares],
            np.uint64,
        )

        def compute_signatures(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
            matched = terms[:0]
            if len(lexicon):
                matched = terms[
                    lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms
                ]
            masks = (multipliers[:, None] | np.uint64(1)) * matched.view(
                np.uint64
            ) <= thresholds[:, None]
            subsets = [*(matched[mask] for mask in masks), terms]
            hashes = [
                xxhash.xxh3_64_intdigest(s) if len(s) else EMPTY_SIGNATURE
                for s in subsets
            ]
            return np.array(hashes, np.uint64)

        @F.arrow_udf("array<bigint>")
        def compute_fingerprints(texts: pa.Array, *matched_terms: pa.Array) -> pa.Array:
            lexicons = (
                unpack_lists(matched_terms[0])
                if matched_terms
                else [broadcast_lexicon.value] * len(texts)
            )
            return pack_hash_lists(
                list(map(compute_signatures, _iter_term_sets(texts), lexicons))
            )

        return compute_fingerprints


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures.

    Positions where both signatures are empty are ignored. If none remain, the result is 1.
    """

    def compare(a: Column, b: Column) -> Column:
        return F.when((a != EMPTY_SIGNATURE) | (b != EMPTY_SIGNATURE), a == b)

    matches = F.zip_with(left, right, compare)
    match_rate = F.try_divide(
        F.size(F.filter(matches, lambda a: a)), F.size(F.array_compact(matches))
    )
    return F.coalesce(match_rate, F.lit(1.0))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal signatures."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda value: F.hex(value)), "-")
    )
