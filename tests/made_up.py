"""Builders for small test input tables. All samples, drugs and malformed files are synthetic."""

import itertools
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from doselens.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 4)
LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=9)

PLANTED_DRUG = "Alphanib"
OTHER_DRUG = "Betanib"
PLANTED_GENES = {"G00", "G01", "G02"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def table(name, rows) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted trailing fields with null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_tables(data_dir, **tables) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def make_matrix_file_rows(
    file_id, layout, lines, delivered_at=BASE_TIMESTAMP, first_line=0
):
    """Build the matrix_lines rows for one file, replacing each '|' with a tab."""
    return [
        (file_id, layout, line_number, line.replace("|", "\t"), delivered_at)
        for line_number, line in enumerate(lines, first_line)
    ]


def write_planted_tables(data_dir, samples=240, genes=24, shuffled=False) -> str:
    """Write tables for two drugs, each with a response correlated with its own three genes unless shuffled."""
    rng = np.random.default_rng(7)
    latent_factors = rng.normal(size=(samples, 2))
    log_expression = rng.normal(3, 0.3, size=(samples, genes))
    log_expression[:, :6] += 0.4 * np.repeat(latent_factors, 3, axis=1)
    aucs = 150 + 40 * latent_factors + rng.normal(0, 8, latent_factors.shape)
    if shuffled:
        aucs = rng.permutation(aucs)
    expression = np.exp(log_expression).round(2)
    expression[:, -1] = 0
    return write_tables(
        data_dir,
        gene_counts=[
            (f"S{i:03d}", f"G{g:02d}", expression[i, g], i // 10, BASE_TIMESTAMP)
            for i, g in np.ndindex(expression.shape)
        ],
        drug_responses=[
            (
                2 * i + d,
                (PLANTED_DRUG, OTHER_DRUG)[d],
                f"S{i:03d}",
                1.0,
                aucs[i, d],
                400,
            )
            for i, d in np.ndindex(aucs.shape)
        ],
        curated_genes=[
            (PLANTED_DRUG, f"G{g:02d}") for g in (0, 1, 2, 3, 4, 9, genes - 1)
        ],
    )


def write_edge_case_tables(data_dir) -> str:
    """Write a small version of every input table, covering each kind of data quality issue in the source data."""
    return write_tables(
        data_dir,
        gene_counts=_make_edge_case_counts(),
        genes=[
            ("g1", "A"),
            ("g2", None),
            ("g3", "A"),
            ("Ünmeasured", "U"),
            ("silent", "S"),
        ],
        drug_responses=_make_edge_case_responses(),
        drug_families=[
            *[("Alphanib (A-1)", "KINASE_CLASS_C")] * 2,
            ("Alphanib (A-2)", "Other / unassigned"),
            ("ZR80213", "KINASE_CLASS_C"),
            ("ZR80213", "Other / unassigned"),
            ("β-Mab ", None),
            ("Unscreened", "lonely"),
            (None, "hollow"),
        ],
        curated_genes=[
            *[
                ("Alphanib", gene)
                for gene in ("g1", "g1", "g2", "silent", "broken", "Ünmeasured", None)
            ],
            ("Flat", "g3"),
            (None, "g1"),
        ],
        matrix_lines=_make_edge_case_matrix_lines(),
        clinical_labels=[
            *[
                ("vital", sample_id, label)
                for sample_id, label in (
                    ("a", "Alive"),
                    ("b", "alive"),
                    ("c", None),
                    (None, "Dead"),
                )
            ],
            *[
                ("treatment", sample_id, label)
                for sample_id, label in (
                    ("V.1", "Group 1"),
                    ("V-1", "1"),
                    ("V.2", "2"),
                    ("V.3", "0"),
                )
            ],
            *[("generic", "s.1", label) for label in ("low", "high")],
            *[("other", "t", "Positive")] * 2,
            ("other", "u", None),
        ],
        studies=[
            (
                1,
                "full",
                "cv_and_test",
                2,
                ["Alphanib", None, "Alphanib"],
                ["dge", "random"],
                ["rf"],
                BASE_TIMESTAMP,
            ),
            (
                2,
                None,
                "cv",
                1,
                ["Alphanib", "ZR80213"],
                ["dge"],
                ["gdb"],
                BASE_TIMESTAMP,
            ),
            (
                3,
                "owing",
                "cv_and_test",
                1,
                ["Alphanib"],
                ["dge"],
                ["rf", "lgbm"],
                BASE_TIMESTAMP,
            ),
            (4, "no lists", "cv_and_test", 3, None, [], ["rf"], BASE_TIMESTAMP),
            (
                5,
                "no repeats",
                "cv_and_test",
                None,
                ["Alphanib"],
                ["dge"],
                ["rf"],
                BASE_TIMESTAMP,
            ),
            (
                6,
                "negative",
                "cv_and_test",
                -2,
                ["Alphanib"],
                ["dge"],
                ["rf"],
                BASE_TIMESTAMP,
            ),
        ],
        cv_results=_make_edge_case_folds(),
        holdout_results=_make_edge_case_holdouts(),
        selected_genes=_make_edge_case_selections(),
        roc_archive=_make_edge_case_curves(),
    )


def _make_edge_case_counts():
    rng = np.random.default_rng(3)
    rows = [
        (f"2{i % 3}-{i:02d}", gene, round(rng.gamma(1.5, 4), 2), i // 6, BASE_TIMESTAMP)
        for i, gene in itertools.product(range(28), ("g1", "g2", "g3", "G4", "é5"))
        if rng.random() > 0.1
    ]
    invalid_rows = [
        ("20-00", "g1", cpm, 0, LATER_TIMESTAMP) for cpm in (None, nan, inf, -inf, -1.0)
    ]
    control_rows = [
        ("00-00", "g1", 2.0 + batch, batch, BASE_TIMESTAMP) for batch in range(5)
    ]
    extra_rows = [
        ("21-28", "broken", None, 9, BASE_TIMESTAMP),
        ("21-01", "silent", 0.0, 0, BASE_TIMESTAMP),
        ("21-01", "g2", 7.5, 8, LATER_TIMESTAMP),
    ]
    return [*rows, *rows[:7], *invalid_rows, *control_rows, *extra_rows]


def _make_edge_case_responses():
    rng = np.random.default_rng(5)
    lab_ids = [f"2{i % 3}-{i:02d}" for i in range(32)]
    rows = [
        *[
            (
                f"Alphanib (A-{1 + i % 2})",
                lab_id,
                10.0,
                round(rng.uniform(20, 280), 1),
                400,
            )
            for i, lab_id in enumerate(lab_ids)
        ],
        *[
            ("ZR80213", lab_id, i / 7, (0.1, 0.1, 50.0, 120.3, 120.3)[i % 5], 301)
            for i, lab_id in enumerate(lab_ids[:15])
        ],
        *[("Flat", lab_id, nan, 0.0, 350) for lab_id in lab_ids[:4]],
        *[
            ("Alphanib (A-1)", "20-00", None, auc, 400)
            for auc in (1.0, 2900.0, nan, inf, None)
        ],
        ("Alphanib (A-1)", "21-28", inf, 2.0, 400),
        ("Alphanib (A-1)", None, 1.0, 3.0, 400),
        ("alphanib (a-1)", "20-03", 1.0, 90.0, 400),
        (" Spacenib", "20-03", 1.0, 90.0, 400),
        *[
            ("β-Mab ", lab_id, 2.0, auc, 999)
            for lab_id, auc in (("20-03", 10.0), ("20-06", 30.0))
        ],
        ("Nobody", None, 1.0, 5.0, 400),
        ("Rare", "20-00", 1.0, 5.0, 300),
        ("Undeclared", "20-00", 1.0, 5.0, None),
        (None, "only-here", 1.0, 5.0, 400),
    ]
    timestamps = itertools.cycle(
        (
            BASE_TIMESTAMP,
            BASE_TIMESTAMP - timedelta(microseconds=1),
            None,
            LATER_TIMESTAMP,
            LATER_TIMESTAMP,
        )
    )
    trailing_fields = [
        ("Alphanib (A-1)", 400, "20-00"),
        ("ZR80213", 500, "side"),
        ("β-Mab", 301, None),
        ("Rare", 300),
        (None, 900),
    ]
    padded_fields = itertools.chain(trailing_fields, itertools.repeat(()))
    return [
        (row_id, *row, next(timestamps), *next(padded_fields))
        for row_id, row in enumerate([*rows, *rows[:3]])
    ]


def _make_edge_case_matrix_lines():
    counts_file_rows = make_matrix_file_rows(
        1,
        "counts",
        [
            "Gene|Symbol|20X00|21X01|21X01|νέοX",
            "g1|A|1.|.5|+2.5e-02|-3",
            "g2||NA|NaN|1,5|",
            "g2||1e999| 1|1d|Infinity",
            "g3|A|0x10|4\r|٣|5\n",
            "|A|1|2|3|4",
            "g3|A|1",
            "g3|A|1|2|3|4|5",
            "",
        ],
    )
    rpkm_header = "gene_id|gene_name|COHORT-20-K1-03A-01R|junk|xCOHORT-21-K2-01A-01R-09A-02Ry|COHORT-20-K-03A-01R"
    return [
        *counts_file_rows,
        *counts_file_rows[:2],
        *make_matrix_file_rows(2, "counts", ["g1|A|9"], first_line=1),
        *make_matrix_file_rows(
            3,
            "counts",
            ["Gene|Symbol|21X01", "g2|A|0.25", "g3|A|8"],
            BASE_TIMESTAMP + timedelta(days=1),
        ),
        *make_matrix_file_rows(
            4, "rpkm", [rpkm_header, "g1|A|1|2|3|4", "g2|B|-1|x||4"]
        ),
        *make_matrix_file_rows(
            5, "variants", ["#CHROM|POS|V-1|V-2", "X|0100|0|2", "1||1|."]
        ),
        *make_matrix_file_rows(6, "variants", ["#CHROM", "1"]),
        *make_matrix_file_rows(7, "generic", ["|s 1|Ś2|", "probe|-1.5|2E3|7"]),
        *make_matrix_file_rows(7, "generic", ["far|1|2|3"], first_line=5000),
        *make_matrix_file_rows(7, "generic", ["farther|4|5|6"], first_line=2**30),
        *make_matrix_file_rows(8, "unheard_of", ["a|b|c", "1|2|x"]),
    ]


def _make_edge_case_folds():
    sample_index_repr = "Index(['a', '',\n 'c'], dtype='object', name='SID')"
    valid_folds = [
        (sample_index_repr, "[0 1 1 0]", "[0, 1, 0, 1]", "[0.25 1.   2.5e-01\n 0.75]"),
        (None, "[1. 0.]", "[+1 -0]", "[0.6 0.6]"),
        ("['z']", "[1]", "[0]", "[0.]"),
    ]
    invalid_folds = [
        (sample_index_repr, "[0 1 ... 1]", "[0 1 ... 1]", "[0.1 0.2 ... 0.3]"),
        (sample_index_repr, "[0 1]", "[0 1]", "[0.1 nan]"),
        (sample_index_repr, "[0 -1]", "[0 1]", "[0.1 0.2]"),
        (sample_index_repr, "[0 1]", "[0,1]", "[0.1 0.2]"),
        (sample_index_repr, "[0 1]", "[0 1]", "[0.1\t0.2]"),
        (sample_index_repr, "[]", "[]", "[]"),
        (sample_index_repr, None, "[0]", "[0.1]"),
    ]
    folds_by_run = {
        (1, 1, "Alphanib", "dge", "rf"): [*valid_folds, *invalid_folds, valid_folds[0]],
        (1, 2, "Alphanib", "dge", "rf"): valid_folds[:1],
        (1, 9, "Alphanib", "dge", "rf"): valid_folds[:1],
        (2, 1, "Alphanib", "dge", "gdb"): valid_folds[2:],
        (2, 1, "ZR80213", "dge", "gdb"): invalid_folds[:1],
        (3, 1, "Alphanib", "dge", "rf"): valid_folds,
        (77, 1, "Flat", "pca", "svm"): [
            (sample_index_repr, "[0 0]", "[0 1]", "[0.2 0.9]")
        ],
    }
    rows = [
        (*run_key, fold, *fields, BASE_TIMESTAMP)
        for run_key, folds in folds_by_run.items()
        for fold, fields in enumerate(folds)
    ]
    return [*rows, *rows[:2]]


def _make_edge_case_holdouts():
    valid_predictions = [
        ("a", 1, 1, 0.9),
        ("b", 0, 0, 0.5),
        ("a", 1, 0, 0.5),
        (None, 0, 1, 1.0),
        ("c", 1, 0, 0.0),
        ("d", 0, 0, 0.0003),
    ]
    invalid_predictions = [
        ("e", -1, 1, 0.9),
        ("e", 1, None, 0.9),
        ("e", 1, 1, nan),
        ("e", 1, 1, 1.5),
        ("e", None, 1, None),
    ]
    predictions_by_run = {
        (1, 1, "Alphanib", "dge", "rf"): [*valid_predictions, *invalid_predictions],
        (1, 1, "Alphanib", "random", "rf"): valid_predictions,
        (1, 2, "Alphanib", "dge", "rf"): valid_predictions[:2],
        (1, 2, "Alphanib", "random", "rf"): valid_predictions[1:3],
        (1, 0, "ZR80213", "dge", "gdb"): valid_predictions[:1],
        (3, 1, "Alphanib", "dge", "rf"): invalid_predictions,
        (4, 1, "Flat", "shap", "rf"): valid_predictions[1:2],
        (5, 1, "Alphanib", "dge", "rf"): valid_predictions,
    }
    rows = [
        (*run_key, line_number, *fields, BASE_TIMESTAMP)
        for run_key, predictions in predictions_by_run.items()
        for line_number, fields in enumerate(predictions, 1)
    ]
    return [*rows, *rows[:3]]


def _make_edge_case_selections():
    gene_lists = {
        ("Alphanib", "dge"): ["g1", "g2", "g2", None, "unheard"],
        ("Alphanib", "shap"): ["g2", "g3", "unheard"],
        ("ZR80213", "dge"): ["g3"],
        ("ZR80213", "shap"): ["g2", "Ünmeasured"],
        ("Flat", "dge"): [None],
        ("Flat", "shap"): [None],
    }
    selection_keys = itertools.product((1, 2), ("rf", "gdb"), ("0", "1", "hold_out"))
    return [
        (1, iteration, drug, selector, classifier, split, gene, BASE_TIMESTAMP)
        for i, (iteration, classifier, split) in enumerate(selection_keys)
        for (drug, selector), genes in gene_lists.items()
        for gene in genes[i % 2 :]
    ]


def _make_edge_case_curves():
    curve = [
        (1, 0.0, 0.0, inf),
        (2, 0.25, 0.5, 0.7),
        (9000, nan, 0.6, 0.5),
        (20000, 0.5, 0.75, None),
        (20001, 1.0, 1.0, 0.1),
    ]
    points_by_path = {
        "results/run/1/Alphanib/02-29-2024/cv/dge/rf/roc_data.tsv": [
            *curve,
            *curve[:2],
        ],
        "/results/run//007/β-Mab/03-01-2023/cv_and_test/shap/gdb/hold_out/roc_data.tsv/": curve[
            :1
        ],
        "results/run/2/Alphanib/03-01-2023/cv/dge/hold_out/roc_data.tsv": [
            (1, nan, nan, inf),
            (2, None, 1.0, 0.1),
        ],
        "results/run/1/Alphanib/02-29-2023/cv/dge/rf/roc_data.tsv": curve,
        "results/run/1/Alphanib/3-1-2023/cv/dge/rf/roc_data.tsv": curve,
        "results/run/1234567890/Alphanib/03-01-2023/cv/dge/rf/roc_data.tsv": curve,
        "results/run/1/Alphanib/03-01-2023/cv/dge/rf/old/roc_data.tsv": curve,
        "": curve,
    }
    return [
        (path, *point) for path, points in points_by_path.items() for point in points
    ]
