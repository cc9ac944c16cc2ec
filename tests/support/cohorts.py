"""Small test cohorts. All patients, genes and reports are synthetic."""

from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from hemarisk.functions.labs import LABS
from hemarisk.plans.study import build_column_training_set
from hemarisk.sources.schemas import COHORT_TABLES

ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
DELIVERY_FILE_FIELDS = [
    ("delivery_id", pa.int64()),
    ("sent_at", pa.timestamp("us")),
    ("csv_text", pa.string()),
]
SCHEMAS = {
    **{
        name: [(f.name, ARROW_TYPES[f.type]) for f in fields]
        for name, fields in COHORT_TABLES.items()
    },
    "clinical_files": DELIVERY_FILE_FIELDS,
    "molecular_files": DELIVERY_FILE_FIELDS,
    "outcome_updates": [
        ("update_id", pa.int64()),
        ("id", pa.string()),
        ("os_years", pa.string()),
        ("os_status", pa.float64()),
        ("reported_at", pa.timestamp("us")),
    ],
}

KARYOTYPES = [
    None,
    "",
    "46,XX",
    "\t46,xy[20]\xa0",
    "46,xx[10] /47,xx,+8[10]",
    "45,xy,\xa0-7,inv(3)(q21q26),add(12)(p13),dup(1)(q21q32)",
    "46,XX,T(8;21)(q22;q22),t(;),t()",
    "43-45,x,-x,del(5q),ins(3;3)(q26;q21q26),+2mar//",
    "46,x,idic(x)(q13),i(17)(q10),–7,der(1;7),-Y",
    "-٧,del(é²),repeat(prévu)",
]
GENES = [
    "G1",
    "G1",
    "G2",
    "G2",
    "g2",
    "G2 ",
    "G.3",
    "G'4`",
    "G_5",
    "Ｇ",
    "\U0001d406",
    "",
    None,
]
EFFECTS = ["stop", "stop", "Stop", "frame shift", "100%s", None]
CHROMOSOMES = ["1", "\t1\xa0", "10", "2", "X", "x", "7.0", "nan", " ", None]
PROTEIN_CHANGES = ["p.R12H", "p.R12fs*7", "p.R012H", "p.K700E", "p.?", "p.V٧E", None]
VAFS = [0.3, 0.1, 0.1, 0.0, 45.0, nan, None]
EDGE_CASE_LAB_VALUES = [None, None, nan, inf, -inf, -1.0, -0.01, 0.0]
INVALID_YEARS = [None, "", "NA", "nan", "1,5", ">10", "30d", "1e999", "2\n"]
EDGE_CASE_YEARS = [*INVALID_YEARS, " 2.5 ", "1.2e-01", "-0.0", "7"]
START_TIME = datetime(2024, 1, 1)

CLINICAL_HEADER = "ID,CENTER,BM_BLAST,WBC,ANC,MONOCYTES,HB,PLT,CYTOGENETICS"
# Deliberately corrupted deliveries.
CLINICAL_FILES = [
    (
        START_TIME,
        f'{CLINICAL_HEADER}\nN1,A,1,2,3,4,5,6,"46,xx"\n\nT1, B ,NA,"7", 8 ,<0.1,inf,1e2,\n',
    ),
    (
        None,
        f'\ufeff{CLINICAL_HEADER}\r\nN1,old,9,9,9,9,9,9,-7\r\nN2,"say ""hi""",3f\r\nT2,C,+.5',
    ),
    (
        START_TIME,
        f'{CLINICAL_HEADER},ID\nN1,tie,0,0,0,0,0,0,+8,other\nN1,last,1,1,1,1,1,1,"null"',
    ),
    (
        START_TIME,
        f'{CLINICAL_HEADER}\nN3,"open\nN4,mid"dle\nN5,"a"b\nN6,,,,,,,,46,xx\n,A\nNA\n \n',
    ),
    (
        START_TIME,
        '"PLT",HB,NOTE,MONOCYTES,ANC,WBC,BM_BLAST,CYTOGENETICS,ID\n1,2,x,3,4,5,6,"45,x,-y",N7',
    ),
    (START_TIME, "ID,CENTER,BM_BLAST\nN8,A,1\n"),
    (START_TIME, f"\n{CLINICAL_HEADER}\nN9,A,1,2,3,4,5,6,x"),
    (START_TIME, f'{CLINICAL_HEADER},"\nN9,A,1,2,3,4,5,6,x'),
    (START_TIME, CLINICAL_HEADER),
    (START_TIME, ""),
    (START_TIME, None),
]
MOLECULAR_FILES = [
    (
        START_TIME,
        "ID,CHR,START,END,GENE,VAF\nN1, X,+5,1.0,G1,0.4\nN1, X,+5,1.0,G1,0.4\nN1,,,,G2,nan\n",
    ),
    (
        None,
        'GENE,ID,START,END\r\nG2,N2,9223372036854775808," -7 "\r\nNEW,N2\r\nG1,UNKNOWN\r\n',
    ),
    (START_TIME, "id,gene\nN1,G1\n"),
    (START_TIME, None),
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write rows as Parquet tables; omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_cohort(output_dir: Path) -> str:
    """Write a skewed edge-case cohort: one ID, time and center each cover a third of their table."""
    rng = Random(7)
    train_ids = [f"P{i}" for i in range(240)]
    test_ids = [f"T{i}" for i in range(60)] + ["P1", " P2"]

    def make_patient(patient_id: str) -> tuple:
        labs = (
            (
                rng.choice(EDGE_CASE_LAB_VALUES)
                if rng.random() < 0.15
                else rng.randint(1, 300) / 10
            )
            for _ in LABS
        )
        center = rng.choice(["A", "A", "a ", "B", "C", None])
        return (patient_id, center, *labs, rng.choice(KARYOTYPES))

    def make_mutations(ids: list[str]) -> list[tuple]:
        skewed_ids = (
            rng.choices(ids[5:], k=4 * len(ids))
            + [ids[6]] * 2 * len(ids)
            + ["CONTROL"] * 9
        )
        rows = [
            (
                patient_id,
                rng.choice(CHROMOSOMES),
                1,
                2,
                "A",
                "C",
                rng.choice(GENES),
                protein_change,
            )
            + (rng.choice(EFFECTS), rng.choice([*VAFS, *(rng.random() for _ in VAFS)]))
            for patient_id, protein_change in zip(skewed_ids, cycle(PROTEIN_CHANGES))
        ]
        edge_cases = [(ids[0], "G1", inf), (ids[0], "G2", 0.5), (ids[1], "RARE", -inf)]
        edge_cases += [(ids[2], "G1", 0.1)] * 7
        return rows + [
            (patient_id, "1", 1, 2, "A", "C", gene, None, "rare", vaf)
            for patient_id, gene, vaf in edge_cases
        ]

    def make_label() -> tuple:
        typical_years = rng.choice(
            ["1.5", str(rng.randint(-1, 90) / 10), str(rng.random() * 9)]
        )
        years = rng.choice(EDGE_CASE_YEARS) if rng.random() < 0.1 else typical_years
        return years, rng.choice([0.0, 1.0] * 12 + [2.0, nan, None])

    timestamps = [None, *(START_TIME + timedelta(days=day) for day in range(3))]
    follow_up_ids = [*train_ids[:40], "NEW"]
    updates = [
        (i, rng.choice(follow_up_ids), *make_label(), rng.choice(timestamps))
        for i in range(120)
    ]
    return write_tables(
        output_dir,
        clinical_train=[make_patient(patient_id) for patient_id in train_ids],
        clinical_test=[make_patient(patient_id) for patient_id in test_ids],
        molecular_train=make_mutations(train_ids),
        molecular_test=make_mutations(test_ids),
        target_train=[
            (patient_id, *make_label()) for patient_id in [*train_ids[:-4], "STRAY"]
        ],
        outcome_updates=updates + updates[:30],
        clinical_files=[(i, *file) for i, file in enumerate(CLINICAL_FILES)],
        molecular_files=[(i, *file) for i, file in enumerate(MOLECULAR_FILES)],
    )


COVARIATES = ["strong", "gappy", "flag", "noise", "constant"]


def simulate_cohort(n: int, seed: int = 0, n_folds: int = 2) -> pd.DataFrame:
    """Simulate patients whose hazard depends on three covariates; a third are tied at one time."""
    rng = np.random.default_rng(seed)
    strong, gappy, noise = rng.normal(size=(3, n))
    flag = (rng.random(n) < 0.3).astype(float)
    event_time = rng.exponential(4 * np.exp(0.5 * gappy - strong - flag))
    censoring_time = rng.uniform(0, 12, n)
    time = np.minimum(event_time, censoring_time).round(2)
    low, high = np.quantile(time, [1 / 3, 2 / 3])
    return pd.DataFrame(
        {
            "id": [f"P{i}" for i in range(n)],
            "os_years": np.where((low <= time) & (time <= high), low, time),
            "os_status": event_time <= censoring_time,
            "fold": np.arange(n, dtype=np.int32) % n_folds,
            "strong": strong,
            "gappy": np.where(rng.random(n) < 0.2, np.nan, gappy),
            "flag": flag,
            "noise": noise,
            "constant": 0.1,
        }
    )


def to_spark(spark, patients: pd.DataFrame):
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(patients, preserve_index=False))


def training_set(spark, patients: pd.DataFrame, folds=(), columns=tuple(COVARIATES)):
    return build_column_training_set(to_spark(spark, patients), columns, folds)
