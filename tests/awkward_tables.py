"""Schema-valid input tables with edge-case data. All corrupt lines and documents here are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from podsift.beans import FEATURES

NON_NULLABLE_COLUMNS = {
    "shape_samples": {"sample_id", "split_name"},
    "belt_scans": {"scan_id", "received_at"},
    "score_log": {"score_id", "eval_id", "model_name", "split_name", "scored_at"},
    "embeddings": {"vec_id"},
    "lineitem": {"l_orderkey"},
}
NAN, INFINITY = float("nan"), float("inf")


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write shuffled copies of the source tables with injected nulls and extra edge-case rows."""
    row_factories = {
        "shape_samples": _make_edge_case_samples,
        "belt_scans": _make_edge_case_scans,
        "csv_lines": _make_edge_case_lines,
        "score_log": _make_edge_case_scores,
        "run_documents": _runs,
        "embeddings": _make_edge_case_vectors,
        "lineitem": lambda first: [
            first,
            first | {"l_tax": NAN, "l_quantity": INFINITY, "l_returnflag": " r\t"},
        ],
        "saved_network": lambda first: [],
    }
    for name, make_rows in row_factories.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            make_rows(table.slice(0, 1).to_pylist()[0]), table.schema
        )
        table = pa.concat_tables(
            [
                _inject_nulls(
                    table, NON_NULLABLE_COLUMNS.get(name, table.column_names)
                ),
                edge_case_table,
            ]
        )
        shuffled = table.take(np.random.default_rng(0).permutation(table.num_rows))
        pq.write_table(shuffled, target_dir / f"{name}.parquet")


def _inject_nulls(table: pa.Table, excluded_columns) -> pa.Table:
    """Set some values to null in each column outside ``excluded_columns``. Duplicate rows get the same nulls."""
    ids = table.column(0).to_numpy()
    for index, name in enumerate(table.column_names):
        if name not in excluded_columns:
            column_with_nulls = pc.if_else(
                (ids + 7 * index) % 41 == 0,
                pa.scalar(None, table[name].type),
                table[name],
            )
            table = table.set_column(index, table.field(index), column_with_nulls)
    return table


def _make_edge_case_samples(first: dict) -> list[dict]:
    splits = ["train", "train", "val", "test"]
    hot_key_overrides = [
        {"split_name": splits[index % 4], "lot_id": 1} for index in range(500)
    ]
    edge_case_overrides = [
        dict.fromkeys(FEATURES) | {"split_name": "train", "class_label": None},
        dict.fromkeys(FEATURES) | {"split_name": "train", "class_label": " "},
        dict.fromkeys(FEATURES) | {"split_name": "test", "lot_id": 2},
        {
            "split_name": "train",
            "class_label": "\N{IDEOGRAPHIC SPACE}b0mbay\N{NO-BREAK SPACE}",
        },
        {
            "split_name": "train",
            "class_label": "wei\N{LATIN SMALL LETTER SHARP S} bean",
            "area": 7,
        },
        {"split_name": "train", "class_label": "it's\\odd", "eccentricity": 0.0},
        {"split_name": "val", "eccentricity": -0.0},
        {
            "perimeter": INFINITY,
            "roundness": -1.0,
            "solidity": "1.2e-05",
            "convex_area": 0,
        },
        {
            "perimeter": NAN,
            "roundness": 0.0,
            "solidity": "9" * 400,
            "compactness": ".5 cm",
        },
    ]
    return [
        first | overrides | {"sample_id": -index}
        for index, overrides in enumerate(hot_key_overrides + edge_case_overrides)
    ]


def _make_edge_case_scans(first: dict) -> list[dict]:
    duplicate_scans = [first | {"scan_id": -1}] * 100
    null_features_scan = (
        first
        | dict.fromkeys(FEATURES)
        | {"scan_id": -2, "scanner": "blind", "scanned_at": None}
    )
    pre_epoch_scan = first | {
        "scan_id": -3,
        "scanner": "lone",
        "scanned_at": datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    }
    return [*duplicate_scans, null_features_scan, pre_epoch_scan]


def _make_edge_case_lines(first: dict) -> list[dict]:
    files = {
        (-1, "train"): {
            1: '\N{ZERO WIDTH NO-BREAK SPACE}"Class",Area,Area,ConvexArea,Solidity,Extent,\r',
            2: 'sira,-90,1,100,,NA,"a,""b"""\r',
            3: "\r",
            4: '"SIRA ",90,2,100,0.9,',
            7: "cali,1e2,3, 200 ,1.2e-03,,x",
            8: 'cali,"1',
            9: "cali,1,2,3,4,5,6,7",
            10: "None",
            11: " ",
        },
        (-1, "val"): {
            1: "Class,Area,ConvexArea,Solidity",
            2: "horoz,90,100,0.9 cm",
            3: 'sira,"1,000",5,1.2e-03',
        },
        (-1, "test"): {2: "no,header", 3: "", 4: "at,all"},
        (-2, "train"): {1: "Area,Class"},
        (-2, "test"): {
            1: "Area,ConvexArea,Perimeter",
            2: "1,2,",
            3: "1,2,",
            4: "+5.,.5,",
        },
        (-3, "val"): {1: "", 2: "Area"},
    }
    return [
        {
            "delivery_id": delivery_id,
            "split_name": split,
            "line_no": line_no,
            "line_text": text,
        }
        for (delivery_id, split), lines in files.items()
        for line_no, text in lines.items()
    ]


def _make_edge_case_scores(first: dict) -> list[dict]:
    base_row = first | {
        "eval_id": -1,
        "model_name": "ANN",
        "split_name": "test",
        "true_code": 2,
    }
    cases = [
        {"scores": [0.0] * 7},
        {"scores": [5000.0, 5000.0, -5000.0, 0, 0, 0, 0], "split_name": "train"},
        {"scores": [1.0, None, 0, 0, 0, 0, 0]},
        {"scores": [1.0, -INFINITY, 0, 0, 0, 0, 0]},
        {"scores": [1.0] * 8},
        {"scores": [9.0, 0, 0, 0, 0, 0, 0], "true_code": -1},
    ]
    return [
        base_row | case | {"score_id": -index} for index, case in enumerate(cases)
    ] * 40


def _runs(first: dict) -> list[dict]:
    model_result = {
        "best_params": {"lr": 0.0001, "note": 'say "12"', "depth": None},
        "metrics": {"Accuracy": 0.5},
        "speed": {"FPS": INFINITY},
        "confusion_matrix": [[0, 0], [1, 3]],
        "train_noise": {
            "gaussian": [],
            "salt_pepper": [{"intensity": 0.0005, "accuracy": n} for n in (1, 0.90625)],
        },
    }
    ann_result = model_result | {
        "loss_history": {"train": [3, 2, 2, 2, 2, 2, 2, 1], "val": []}
    }
    full_json = json.dumps({"SVM": {}, "ANN": ann_result, "RF": model_result}, indent=2)
    runs = [
        (-1, "all", 1, full_json),
        (-1, "RF", 2, json.dumps({"SVM": model_result})),
        (-1, "all", 3, full_json[: full_json.index('"RF"')]),
        (-1, "all", 4, full_json + " trailing"),
        (-1, "all", 5, f"[{full_json}]"),
        (-1, "all", 6, "{'SVM': {}}"),
        (-1, "all", 7, "{}, {}"),
        (-1, "all", 8, "null"),
        (-2, "all", 1, full_json),
        (-2, "RF", 2, json.dumps({"RF": model_result})),
        (-2, "all", 2, "{}"),
        (-2, "ANN", 2, json.dumps({"ANN": ann_result})),
        (-2, "SVM", 1, json.dumps({"SVM": model_result})),
    ]
    return 2 * [
        dict(zip(first, (index, study, mode, datetime(2020, 1, day, tzinfo=UTC), text)))
        for index, (study, mode, day, text) in enumerate(runs)
    ]


def _make_edge_case_vectors(first: dict) -> list[dict]:
    embedding = first["embedding"]
    vectors = [
        [],
        embedding[:63],
        [*embedding, 1.0],
        [None, NAN, INFINITY, *embedding[3:]],
        embedding,
    ]
    return [
        first | {"vec_id": -1 - index, "embedding": vector}
        for index, vector in enumerate(vectors)
    ]
