"""Small tables of odd rows. All texts, names, chat lines and broken records are made up for the tests."""

import json
import random
from datetime import datetime, timedelta

START_TIME = datetime(2025, 3, 9, 23, 50)

LEXICON = {
    ("hate", "hate"): [
        "brucaño",
        "zorlo",
        "zorlos",
        "Zorlo de barro",
        "de barro",
        "yagüento",
        "zorlo",
    ],
    ("category", "regional"): ["costuño de arena"],
    ("category", "racial"): ["brucaño", "zorlo"],
    ("category", "clase"): ["zorlo", "gru"],
    ("side", "izquierda"): ["gremio", "Unión del Faro", "paro", "reparto"],
    ("side", "derecha"): ["patrón", "BQL", "libre comercio"],
    ("topic", "economia"): ["luz", "costo de vida", "s.a.", "c++"],
    ("topic", "politica"): ["Urna", "urnas", "escaño", "costo"],
    ("topic", "deporte"): ["gol"],
    ("party", "Faro"): ["varnolo", "faro", "union del faro", "faro"],
    ("party", "Ribera"): ["arn", "(ar)", "Mayúscula"],
    ("target", "target"): ["zorl", "zorlo", "brucaño", "gru", "barro", "zorl"],
}

TEXTS = [
    None,
    "",
    " \t\u00a0\u2003",
    "Él niño #Perú @juan http://x.example/a  año—‘raro’ ß 50% _x",
    "ZORLOS de barro, zorlo de barros y BRUCANOES",
    "brucan\u0303o con acento suelto, escan\u0303o tambie\u0301n",
    "azorlo zorlollo @zorlo www.zorlo.example #yaguentos grues",
    "a#b @http://x.example @anahttp://y.example ##gru @@x awww www http",
    "terruco caviar Comunista, terrucas! caviares narcoterrorismo terruco",
    "No, bueno",
    "nunca mal jamás bien jamas bien nada no odio",
    "bueno " + "palabra " * 19,
    "malo " + "palabra " * 31,
    "zorlo terruco odio " + "relleno " * 13,
    "el gremio y el patrón de la Union del Faro: paro, reparto",
    "gremios contra BQL",
    "La luz, el costo de vida; costo  de vida y la S.A. de c++ en la urna_1 @urnas",
    "carne de Varnolo (AR) en la union del faro, gol",
    "the zorlo and you are not with la de ñ",
    "日本語 ПРИВЕТ ½ 😂🙏🏽 que los niños",
    'comillas " y \\ barra\ny salto\r\nde línea\u2028 por la mañana',
    "sinespacios" * 70 + " ñá",
    "el año de la señal 😂 " * 60 + "zorlo al final",
    "El  Año de la\tSeñal es más",
    "el año de la señal es más",
]

INVALID_TIMES = [
    None,
    "",
    "ayer",
    "2025-03-09",
    "2025-03-09 23:50:00",
    "2025-02-30T10:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09T23:50:60Z",
    "2025-03-09T23:50:00.1234567Z",
    "2025-03-09T23:50:00+0100",
    "2025-03-09T23:50:00Z\n",
    "0000-01-01T00:00:00Z",
]

MALFORMED_JSON = [
    "",
    " \t",
    "texto plano",
    "null",
    "7",
    '"cadena"',
    '[{"post_id": "en-lista"}]',
    '{"post_id": "cortado", "text": "zor',
    '{"post_id": "sin-cierre"',
    '{"post_id": "con-cola"} x',
    '{"post_id": "uno"},{"post_id": "dos"}',
    '{"post_id": "de-más"}}',
    "{'post_id': 'comillas'}",
    '{"post_id": "coma",}',
]

EDGE_CASE_PAYLOADS = [
    None,
    *MALFORMED_JSON,
    "{}",
    ' {"post_id": 12, "text": true, "extra": {"a": [1]}, "metadata": {"likes": "5", "gold_label": 1}} ',
    '{"metadata": {"likes": 3000000000, "gold_label": "0"}, "post_id": "grande"}',
    '{"metadata": "ninguna", "text": "\\u00f1 \\ud83d\\ude02 zorlo", "source": ""}',
    '{"metadata": {"likes": 1.5}, "error": "campo propio", "items": NaN}',
]

CHAT_LINES = [
    ":ana!ana@ana.chat.example PRIVMSG #sala :hola zorlo",
    ":niño_1!x@h PRIVMSG #año :  a: b PRIVMSG #otra :c!\u00a0",
    ":ana!ana@h PRIVMSG #sala :dos\nlíneas",
    ":ana!ana@h PRIVMSG #sala :con\rretorno",
    ":ana!ana@h PRIVMSG #sala : k ",
    ":ana!ana@h PRIVMSG #sala :😂",
    ":ana!ana@h privmsg #sala :minúsculas",
    ":ana!ana@h PRIVMSG luis :privado",
    ":ana!ana@h-1 PRIVMSG #sala :guion",
    "@tag=1 :ana!ana@h PRIVMSG #sala :etiquetado",
    "PING :chat.example",
    "",
]

ANNOTATED_LINES = [
    "1\tzorlo de barro\t1\t0\t1",
    '2\t"con\ttabulador y ""comillas"""\t0\t0\t0',
    '3\tdijo "hola" y \\ se fue\t1\t1\t1\tsobra',
    '4\t"sin cierre\t1\t0\t0',
    '5\t"cerrado"y cola\t1',
    "6\t\t1 \t0\t01",
    '7\t""\t1',
    "8",
    "\t",
    "",
    '9\t"' + 'largo "" ' * 3000 + '"\t0\t0\t1',
]

HTML = [
    None,
    "<p>Hola&nbsp;se&ntilde;or &#241; &#x1F602;<br/>zorlo</p>",
    "<p>&lt;b&gt; y &amp;lt; y &inventada; y AT&T</p>",
    "<script>var a = 1;</script><a\nhref='x'>enlace</a> <> 1 < 2",
    "<p>corto</p>",
]


def tables() -> dict[str, list[dict]]:
    """Generate rows for every input table. Log ids have gaps, and rows are shuffled out of log order."""
    rng = random.Random(7)
    pick = rng.choice

    def make_timestamp(index: int) -> datetime:
        return START_TIME + timedelta(
            seconds=index * 2 + 600 * (index // 150), microseconds=rng.randrange(10**6)
        )

    def make_time_str(timestamp: datetime) -> str | None:
        timestamp -= timedelta(seconds=pick([0, 0, 0, 1, 2, 3, -4, 40, 90_000]))
        iso_variants = [
            timestamp.isoformat(),
            timestamp.isoformat(timespec="milliseconds") + "Z",
            timestamp.isoformat(timespec="seconds") + "+00:00",
            (timestamp - timedelta(hours=5)).isoformat() + "-05:00",
        ]
        return pick(INVALID_TIMES if rng.random() < 0.15 else iso_variants)

    def make_post(index: int) -> dict:
        return {
            "post_id": pick(
                [None, "", "repetido", f"p{index // 2}", *[f"q{index}"] * 4]
            ),
            "source": pick(
                [None, "", "Twitter", "twitter", "twitter", "mastodon", "reddit"]
            ),
            "origin": pick([None, "", "a/uno", "b/dos"]),
            "author": pick([None, "", "ana", "ana", "Ana", "ñu", f"autor{index % 40}"]),
            "text": TEXTS[index % len(TEXTS)],
        }

    def make_metadata() -> dict | None:
        label = pick([None, "", "hateful", "non-hateful", "1", "0", "neutral"])
        return pick(
            [
                None,
                {"likes": pick([None, 0, -3]), "gold_label": label},
                {"gold_label": label},
            ]
        )

    def make_predictions(index: int) -> dict:
        side = {
            "label": pick([None, "izquierda", "derecha", "neutro"]),
            "polarization_index": pick([None, 0.3, 1.0]),
        }
        in_burst = index % 150 > 120
        return {
            "text_preview": pick([None, f"vista {index}"]),
            "is_hate_speech": in_burst or pick([None, False, False, True]),
            "hate_words": pick([None, [], ["zorlo", None]]),
            "is_terruco": in_burst or pick([None, False, False, False, True]),
            "sentiment": pick(
                [
                    None,
                    *(
                        {"label": label}
                        for label in (None, "positivo", "negativo", "neutro", "x")
                    ),
                ]
            ),
            "political_classification": pick(
                [None, side, side | {"scores": {"izquierda": 2, "derecha": None}}]
            ),
            "discrimination_types": pick(
                [None, [], [], [None], ["racial", "racial"], ["clase", "racial"]]
            ),
            "toxicity_score": pick([None, 0.0, 0.001, 0.4, 0.405, 0.75, 0.753]),
            "needs_review": pick([None, False, True]),
            "processed_at": make_time_str(make_timestamp(index)),
            "latency_ms": pick([None, -0.25, 12.01, 2000.0, 2000.01, 86_400_000.5]),
        }

    def make_payload(index: int) -> str | None:
        if index < len(EDGE_CASE_PAYLOADS):
            return EDGE_CASE_PAYLOADS[index]
        fields = make_post(index) | {
            "timestamp": make_time_str(make_timestamp(index)),
            "metadata": make_metadata(),
        }
        return json.dumps(fields, ensure_ascii=pick([True, False]))

    def make_archive_line(index: int) -> str:
        return (
            pick(MALFORMED_JSON)
            if index % 4 == 0
            else json.dumps(make_post(index) | make_predictions(index))
        )

    def make_corpus_line(index: int) -> str:
        record = make_post(index) | {
            "id": pick([None, "c1", 5]),
            "content": "otro texto",
            "label": pick([None, True]),
        }
        return (
            pick(MALFORMED_JSON)
            if index % 4 == 0
            else pick(["", " \u00a0"]) + json.dumps(record)
        )

    def make_fetch_fields(index: int) -> dict:
        return {"fetch_id": 3 * index, "fetched_at": make_timestamp(index)}

    def make_id(prefix: str, index: int) -> str | None:
        return pick(
            [None, "", f"{prefix}0", f"{prefix}{index // 3}", f"{prefix}{index}"]
        )

    paths = [
        "d--00/a.json",
        "d--01/sub/b.json",
        "d--01/.c.json.inprogress.1",
        "d.inprogress/e.json",
        "d--02/f.txt",
    ]
    comments = [
        make_fetch_fields(n)
        | {
            "queried_subreddit": "foro",
            "search_term": "urna",
            "comment_id": make_id("c", n),
            "score": pick([None, 4]),
        }
        | {
            "body": pick([*TEXTS, "[deleted]", "   corto   "]),
            "author": pick([None, "", "ana"]),
        }
        for n in range(90)
    ]
    statuses = [
        make_fetch_fields(n)
        | {
            "hashtag": "urna",
            "status_id": make_id("s", n),
            "content": pick(HTML),
            "reblogs_count": pick([None, 2]),
        }
        | {
            "lang": pick([None, "", "es", "und", "ES", "en"]),
            "account": pick([None, {}, {"username": "ana"}]),
        }
        for n in range(90)
    ]
    entries = [
        (kind, label, term)
        for (kind, label), terms in LEXICON.items()
        for term in terms
    ]
    entries.append(("category", "regional", "yagüento"))
    specs = [
        ("a/uno", "train", "text", "twitter", "label"),
        ("a/uno", "train", "headline", "news", None),
        ("a/uno", "train", "missing", "news", None),
        ("b/nada", "train", "text", "twitter", "label"),
        ("dos", "test", "test_case", "reddit", "missing"),
        ("dos", "train", "summary", "reddit", "label_gold"),
    ]
    spec_fields = (
        "spec_id",
        "dataset",
        "split_name",
        "text_column",
        "source",
        "label_column",
    )
    rows_by_table = {
        "raw_posts": [
            make_post(n)
            | {
                "msg_id": n * n - 50,
                "received_at": make_timestamp(n),
                "sent_at": make_time_str(make_timestamp(n)),
                "metadata": make_metadata(),
            }
            for n in range(300)
        ],
        "raw_messages": [
            {
                "message_id": 7 * n,
                "payload": make_payload(n),
                "received_at": make_timestamp(n),
            }
            | {
                "topic": pick(["raw-tweets", "raw-comments"]),
                "partition_no": pick([0, 0, 0, 0, 0, 0, 0, 1]),
            }
            for n in range(220)
        ],
        "classified_posts": [
            {"record_id": 5 * n - 20}
            | (
                make_post(n)
                | make_predictions(n)
                | {"sent_at": make_time_str(make_timestamp(n))}
                if n % 50
                else {}
            )
            for n in range(450)
        ],
        "archive_lines": [
            {"line_id": n, "file_path": pick(paths), "line": make_archive_line(n)}
            for n in range(200)
        ],
        "corpus_lines": [
            {
                "line_id": n,
                "file_name": pick(["corpus.jsonl", "sample.jsonl"]),
                "line": make_corpus_line(n),
            }
            for n in range(120)
        ],
        "annotated_lines": [
            {"line_id": n, "line": line} for n, line in enumerate(ANNOTATED_LINES * 2)
        ],
        "chat_lines": [
            {"line_id": n, "received_at": make_timestamp(n), "line": line}
            for n, line in enumerate(CHAT_LINES * 2)
        ],
        "dataset_rows": [
            {
                "row_id": 2 * n,
                "dataset": pick(["a/uno", "dos"]),
                "split_name": pick(["train", "train", "test"]),
            }
            | {
                column: pick(TEXTS)
                for column in ("text", "headline", "summary", "test_case")
            }
            | {"label": pick([None, "1"]), "label_gold": pick([None, "hateful"])}
            for n in range(150)
        ],
        "dataset_specs": [
            dict(zip(spec_fields, (10 - n, *spec))) for n, spec in enumerate(specs)
        ],
        "reddit_comments": comments + comments[::4],
        "mastodon_statuses": statuses + statuses[::4],
        "lexicon": [
            dict(zip(("entry_id", "kind", "label", "term"), (2 * n, *row)))
            for n, row in enumerate(entries)
        ],
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in enumerate([*TEXTS, "a" * 600, "ab " * 200 + "c"])
        ],
        "pages": [{"page_id": n, "html": markup} for n, markup in enumerate(HTML)],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
