"""Helpers for building small test corpora. All text in these tests is synthetic."""

import re
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq

from hemarisk.cluster import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\xa0break and em space\x1c\x85here",
    "ÉTÉ été İstanbul ß \U0001f600 漢字 \x00 nul",
    "line\r\nline\r\nline\n\nline",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key line site position positions size count group digest copies rank place label draw"
    " term known n n_uses n_removed_lines target weight priority score fold part length matches"
).split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n_words, seed, syllables="ka lo mi ne pu ra si to vu we"):
    """Generate synthetic text in which about one word in five is an English stop word."""
    rng = Random(seed)
    syllable_list = syllables.split()

    def generate_word():
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text, positions, prefix="changed"):
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"{prefix}{position}"
    return " ".join(tokens)


def create_documents_df(spark, texts, sources=None, ids=None, langs=None):
    n = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = (
        ids or range(n),
        texts,
        langs or ["en"] * n,
        sources or ["site"] * n,
        lengths,
    )
    return create_small_df(spark, zip(*columns, strict=True), DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return df.selectExpr("*", *extra_columns, "'dotted' AS `a.b`")


def create_edge_case_documents(spark):
    """Create documents that cover edge cases.

    Includes null and duplicate ids and sources, unusual texts, a duplicate row and conflicting
    column names.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        prose(60, 1),
        prose(60, 1),
        prose(60, 2),
        prose(60, 3),
        prose(60, 4),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, 20, None, None]
    sources = ["a", None, "b"] * 4
    sources[7:9] = ["a", "a"]
    langs = [None, "en"] * 3 + ["en"] * 6
    return with_clashing_columns(create_documents_df(spark, texts, sources, ids, langs))


def read_table_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tokenize_lowercase(text):
    return re.findall("[a-z\xc0-\xff]+", (text or "").encode().lower().decode())


def _single_char_deletions(word):
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def is_one_deletion_apart(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    return first in _single_char_deletions(second) or second in _single_char_deletions(
        first
    )


def reference_spelling_variants(counts):
    """Return sorted (word, correction, root, count, neighbor count, correction count) rows."""
    deletion_index = defaultdict(set)
    neighbors = {}
    corrections = {}
    for word in counts:
        for key in {word, *_single_char_deletions(word)}:
            deletion_index[key].add(word)
    for word, n in counts.items():
        candidates = set().union(
            *(deletion_index[key] for key in {word, *_single_char_deletions(word)})
        )
        neighbors[word] = [
            other for other in candidates if is_one_deletion_apart(word, other)
        ]
        most_frequent = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        corrections[word] = most_frequent if counts[most_frequent] >= 10 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    )
