"""Pure Python reference implementations of logic that SQL can't express."""

import csv
import html
import re

from tests.support import read_table_records


def strip_html(markup):
    return " ".join(html.unescape(" ".join(re.split("<[^>]+>", markup or ""))).split())


def parse_annotated_rows(data_dir):
    for row in read_table_records(data_dir, "annotated_lines"):
        if row["line"]:
            corpus_id, text, hate, _, aggressive = (
                next(csv.reader([row["line"]], delimiter="\t")) + [None] * 4
            )[:5]
            yield {
                "line_id": row["line_id"],
                "corpus_id": corpus_id,
                "text": text,
                "source": "twitter",
                "is_hate_speech": hate == "1",
                "is_aggressive": aggressive == "1",
                "author": f"user_{corpus_id}",
            }


def expected_sent_statuses(data_dir):
    posts_by_status_id = {}
    for row in sorted(
        read_table_records(data_dir, "mastodon_statuses"),
        key=lambda row: row["fetch_id"],
    ):
        text = strip_html(row["content"])
        username = (row["account"] or {}).get("username")
        if (
            row["status_id"]
            and row["lang"] in (None, "", "es", "und")
            and len(text) >= 10
        ):
            post = {
                "post_id": f"mstdn_{row['status_id']}",
                "text": text,
                "source": "mastodon",
            }
            post |= {
                "author": "unknown" if username is None else username,
                "lang": row["lang"] or "es",
            }
            post |= {"sent_at": row["fetched_at"]}
            post |= {name: row[name] or "" for name in ("hashtag", "url", "created_at")}
            post |= {
                name: row[f"{name}_count"] or 0 for name in ("favourites", "reblogs")
            }
            posts_by_status_id.setdefault(row["status_id"], post)
    return list(posts_by_status_id.values())


def murmur3(data, seed=42):
    """Return the 32-bit x86 MurmurHash3 of ``data`` as a signed integer."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)
