"""A plain-Python statement of the catalog rules, used as a brute-force check.

It walks the landed rows one search at a time with the ``json`` module; it is
slow and single-threaded on purpose, and shares no code with the Spark plans.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

DEFAULT_GENRES = [
    "pop", "rock", "latin", "reggaeton", "salsa", "cumbia", "vallenato",
    "hip-hop", "r-n-b", "electronic", "jazz", "classical", "country",
    "metal", "indie", "folk", "blues", "soul", "trap", "bachata",
]


def load_pages(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/search_pages.parquet").to_pylist()


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def parse_body(body):
    """(parsed, total, items or None)."""
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    tracks = obj.get("tracks")
    if not isinstance(tracks, dict):
        return True, None, None
    items = tracks.get("items")
    return True, _int_or_none(tracks.get("total")), items if isinstance(items, list) else None


def selected_pages(rows, genres=None, market="CO", limit=50, all_genres=False):
    wanted = set(genres or DEFAULT_GENRES)
    best = {}
    for r in rows:
        if r["offset"] is None or r["offset"] >= limit:
            continue
        if not all_genres and r["genre"] not in wanted:
            continue
        if market is not None and r["market"] != market:
            continue
        key = (r["market"], r["genre"], r["offset"])
        cand = (r["fetched_at"], r["body"] or "")
        if key not in best or cand > best[key][0]:
            best[key] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def walk_searches(selected, limit=50):
    """Per search: used pages [(offset, total, items)], stop reason and offset."""
    searches = defaultdict(dict)
    for (m, g, o), r in selected.items():
        searches[(m, g)][o] = r
    out = {}
    for key, pages in searches.items():
        used, stop, stop_at = [], "limit", None
        offset = 0
        while offset < limit:
            r = pages.get(offset)
            if r is None:
                stop, stop_at = "gap", offset
                break
            parsed, total, items = parse_body(r["body"])
            if not parsed or items is None:
                stop, stop_at = "invalid", offset
                break
            if len(items) == 0:
                stop, stop_at = "empty", offset
                break
            if offset >= (total or 0):
                stop, stop_at = "past_total", offset
                break
            used.append((offset, total, items))
            offset += 10
        out[key] = (used, stop, stop_at)
    return out


def artist_string(item) -> str:
    artists = item.get("artists") if isinstance(item, dict) else None
    if not isinstance(artists, list):
        return ""
    names = [a.get("name") for a in artists if isinstance(a, dict)]
    return ", ".join(n for n in names if isinstance(n, str) and n != "")


def track_fields(item):
    d = item if isinstance(item, dict) else {}
    album = d.get("album")
    return {
        "track_name": d["name"] if "name" in d else "",
        "artist": artist_string(d),
        "album": album["name"] if isinstance(album, dict) and "name" in album else "",
        "popularity": _int_or_none(d["popularity"]) if "popularity" in d else 0,
        "duration_ms": _int_or_none(d["duration_ms"]) if "duration_ms" in d else 0,
    }


def exploded(walked):
    """(market, genre, offset, pos, item) for every kept item of used pages."""
    rows = []
    for (m, g), (used, _, _) in walked.items():
        for offset, _, items in used:
            for pos, item in enumerate(items):
                if item is None or item == {}:
                    continue
                rows.append((m, g, offset, pos, item))
    return rows


def top_songs(rows, **kw):
    limit = kw.get("limit", 50)
    walked = walk_searches(selected_pages(rows, **kw), limit)
    per_search = defaultdict(list)
    for m, g, offset, pos, item in exploded(walked):
        f = track_fields(item)
        per_search[(m, g)].append({**f, "offset": offset, "pos": pos, "genre": g, "country": m})
    out = []
    for (m, g), tracks in per_search.items():
        seen, kept = set(), []
        for t in sorted(tracks, key=lambda t: (t["offset"], t["pos"])):
            k = (t["track_name"], t["artist"])
            if k in seen:
                continue
            seen.add(k)
            kept.append(t)
        kept.sort(key=lambda t: (t["popularity"] is None, -(t["popularity"] or 0), t["offset"], t["pos"]))
        for i, t in enumerate(kept, 1):
            out.append({**t, "position": i})
    return out


def _key_char(c: str) -> bool:
    return c.isalpha() or unicodedata.category(c) == "Nd" or c in "_-"


def safe_key(genre: str) -> str:
    return "".join(c if _key_char(c) else "_" for c in genre)
