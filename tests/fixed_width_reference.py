"""A plain-Python statement of the fixed-width rules, used as a brute-force check."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

GROUPS = {"Grupo", "GROUP", "GRP"}
TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
LATIN1_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def leaves(folder: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/record_layout.parquet").to_pylist()
    out = [
        {"row_no": r["row_no"], "name": f"campo_{r['elm']}", "pos_ini": r["pos_ini"], "pos_fin": r["pos_fin"], "formato": r["formato"]}
        for r in rows
        if r["elm"] is not None and r["pos_ini"] is not None and r["pos_fin"] is not None and r["formato"] not in GROUPS
    ]
    return sorted(out, key=lambda r: r["row_no"])


def files(folder: str) -> dict[str, list[tuple[int, bytes]]]:
    by_file = defaultdict(dict)
    for r in pq.read_table(f"{folder}/batch_lines.parquet").to_pylist():
        by_file[r["file_name"]][r["line_no"]] = r["line"]
    return {f: sorted(lines.items()) for f, lines in by_file.items()}


def text(raw: bytes) -> str:
    t = raw.decode("latin-1")
    return t[:-1] if t.endswith("\r") else t


def data_lines(folder: str):
    for f, lines in files(folder).items():
        for n, raw in lines[1:-1]:
            yield f, n, text(raw)


def sliced(folder: str):
    lv = leaves(folder)
    for f, n, t in data_lines(folder):
        yield f, n, [t[lf["pos_ini"] - 1 : lf["pos_fin"]] for lf in lv]


def parsed(folder: str):
    for f, n, fields in sliced(folder):
        trimmed = [v.strip(" \t\r\n") for v in fields]
        if all(v == "" for v in trimmed):
            continue
        yield f, n, [None if v in TOKENS else v.strip(LATIN1_WS) for v in trimmed]
