"""A small version of every input table, covering the data quality issues the jobs must handle.

All data is synthetic, and the malformed strings are intentional.
"""

import datetime
import random

from barflow.settings import (
    ALL_FEATURES,
    BASE_FEATURES,
    PRICE_COLUMNS,
    SIGNAL_FEATURES,
    TARGETS,
)
from tests.builders import (
    INF,
    NAN,
    TODAY,
    bars,
    day,
    make_instrument,
    make_timestamp,
    add_row_numbers,
    page,
    reply,
    make_reply_json,
    signal,
)

SYMBOLS = [
    "AAA.X",
    "007.X",
    "O'NE, TWO",
    "PENNY",
    "FLAT",
    "SHORT",
    "LEAP",
    "GAPS",
    "aaa.x",
    "STRAY",
]
TIME_ZONES = [
    "Asia/Tokyo",
    "America/New_York",
    "HST",
    "Pacific/Kiritimati",
    "Mars/Olympus",
    "",
    "+08:00",
    None,
]

DATE_TEXTS = [
    *[
        "2026-06-03",
        "JUN 3, 2026",
        " 03 jun 2026 ",
        "2026-02-30",
        "31 Apr 2026",
        "June 3, 2026",
        "2026-6-3",
    ],
    *[
        "1 Month ago",
        "13 months ago",
        "2 years ago",
        "0 days ago",
        "90 minutes ago",
        "25 hours ago",
        "3 weeks ago",
    ],
    *[
        "99999999999999999999 days ago",
        "5000 years ago",
        "-1 days ago",
        "a day ago",
        "2 days",
        "",
        "0000-01-01",
    ],
    *["2026-06-03T10:00", "2 days ago\n", "xyz 3, 2026", 20260603, None],
]
NEWS_BODIES = [
    '{"news": [7, {"link": "mixed", "title": 5, "source": ["x"]}, "text", null, [], {"link": "last"}, {}]}',
    '{"news": {"link": "not a list"}}',
    '{"news": []} and more',
    '{"news": [{"link": "comma"},]}',
    '{"news": [{"link": "nan", "rank": NaN}]}',
    "{'news': [{'link': 'quotes'}]}",
    '[{"news": [{"link": "wrapped"}]}]',
    '{"news": [{"link": "cut"}, {"li',
    '{"a": 1}, {"news": [{"link": "second"}]}',
    ' \n{"News": [{"link": "case"}], "news": [{"link": "caf\\u00e9", "title": "a \\"b\\"\\n{c}"}]}\n',
    *["{}", "null", "", None],
]
WIRE_BODIES = [
    '[{"id": 1, "datetime": 1700000000, "headline": "later"}, {"id": 1, "datetime": 1600000000, "headline": "first"}]',
    '[{"id": 9007199254740993, "datetime": -5, "headline": ""}, {"id": 1, "datetime": 1600000000, "headline": "tie"}]',
    '[3, {"id": "2", "datetime": 1, "headline": "x"}, {"id": 2.5, "datetime": 1, "headline": "x"}, null]',
    '[{"id": 4, "datetime": 1.5, "headline": "x"}, {"id": 5, "datetime": 1, "headline": 6}, {"id": true}]',
    *[
        '[{"id": 6, "datetime": 1, "headline": "cut"}',
        '{"id": 7, "datetime": 1, "headline": "alone"}',
        "[]",
    ],
]
RESPONSES = [
    *(
        make_reply_json(value)
        for value in (
            1,
            -1,
            " +.5 ",
            "1e-2",
            "1.",
            "NaN",
            "0x1",
            "",
            True,
            [0],
            {},
            None,
            1.01,
            "-2",
        )
    ),
    *(make_reply_json(stock=stock) for stock in (None, 7, "")),
    *[
        make_reply_json(NAN),
        make_reply_json(confidence="0.5d"),
        make_reply_json(1e308),
        make_reply_json(notes={"confidence": 9}),
    ],
    *[
        f"Sure! ```{make_reply_json()}``` Done.",
        make_reply_json() * 2,
        f"{make_reply_json()}, {make_reply_json()}",
        make_reply_json()[:-3],
    ],
    *[
        make_reply_json()[:-1] + ', "confidence": 0.75}',
        make_reply_json()[:-1] + ', "confidence": null}',
        make_reply_json().upper(),
    ],
    *[
        make_reply_json()[:-1] + ",}",
        make_reply_json().replace('"', "'"),
        f'{{"inner": {make_reply_json()}}}',
        "} {",
        "{}",
        "",
        None,
    ],
]
CONFIGS = [
    '{"seq_len": 30, "seq_len": 60, "lr": 1, "weight_decay": 0.8, "feature_columns": [], "end_date": "20240229"}',
    '{"seq_len": "30", "lr": "0.1", "model": 5, "hidden_size": 64.5, "num_layers": 9999999999, "end_date": 20240101}',
    '{"feature_columns": ["a", 1], "target_columns": ["a", null], "scaler": null, "end_date": "20230229"}',
    *[
        '{"feature_columns": ["b", "a"], "target_columns": "a", "data_period": " x "}',
        '{"seq_len": 3',
        "[]",
        "{}",
    ],
    *[None] * 6,
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    daily_bars = _make_daily_bars(rng)
    runs = _make_model_runs(rng)
    tables = {
        "instruments": _make_instruments(),
        "daily_bars": daily_bars,
        "price_feed": _add_duplicates_and_shuffle(rng, _make_price_feed(rng)),
        "dividend_feed": _add_duplicates_and_shuffle(rng, _make_dividend_feed(rng)),
        "news_articles": add_row_numbers(_make_news_articles(rng)),
        "news_pages": _add_duplicates_and_shuffle(rng, _make_news_pages(rng)),
        "news_signals": add_row_numbers(_make_news_signals(rng, daily_bars)),
        "scorer_replies": _add_duplicates_and_shuffle(rng, _make_scorer_replies(rng)),
        "model_runs": runs,
        "run_metrics": _add_duplicates_and_shuffle(
            rng, _make_run_metrics(rng, runs), "log_seq"
        ),
        "predictions": _add_duplicates_and_shuffle(
            rng, _make_predictions(rng, runs), "log_seq"
        ),
        "registry_log": add_row_numbers(_make_registry_log(runs), "log_seq"),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates_and_shuffle(rng, rows, seq_column="ingest_seq"):
    """Assign sequence numbers in random order, duplicate 10% of the rows, and shuffle the result."""
    rows = add_row_numbers(rng.sample(rows, len(rows)), seq_column)
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _maybe_corrupt(rng, value, corruption_rate=0.02):
    return (
        rng.choice([None, NAN, INF, -INF]) if rng.random() < corruption_rate else value
    )


def _maybe_lowercase(rng, symbol):
    return symbol.lower() if rng.random() < 0.2 else symbol


def _generate_random_walk(rng, length, start=50.0):
    closes = [start]
    for _ in range(length - 1):
        closes.append(round(closes[-1] * rng.gauss(1, 0.02), 2))
    return closes


def _make_bar(rng, close, corruption_rate):
    price_fields = {
        name: (
            None
            if close is None
            else _maybe_corrupt(rng, close + rng.random(), corruption_rate)
        )
        for name in PRICE_COLUMNS
    }
    volume = (
        rng.choice([None, 0])
        if rng.random() < corruption_rate
        else rng.randrange(1, 10**10)
    )
    return price_fields | {
        "close": _maybe_corrupt(rng, close, corruption_rate),
        "volume": volume,
    }


def _make_instruments():
    keywords = {
        "company_keywords": ["Éclair", "éclair co", "", None, "CLAIR", "Éclair"],
        "industry_keywords": ['a "b"'],
    }
    return [
        make_instrument("AAA.X", -900, **keywords),
        make_instrument(
            "007.X", -16, company_keywords=["clair", "e", " "], industry_keywords=[]
        ),
        *(
            make_instrument(symbol, -40, company_keywords=[symbol, "%"])
            for symbol in SYMBOLS[2:-1]
        ),
        make_instrument("NEW", -9, industry_keywords=["tides"]),
        make_instrument("YESTERDAY", -1, company_keywords=["x"]),
        make_instrument("FUTURE", 30, company_keywords=["x"]),
    ]


def _make_daily_bars(rng):
    closes_with_gaps = (
        [None] * 3
        + _generate_random_walk(rng, 140)
        + [None] * 40
        + _generate_random_walk(rng, 30)
        + [0.0, 0.0]
        + _generate_random_walk(rng, 60)
    )
    base_bars = [
        *bars("AAA.X", _generate_random_walk(rng, 780), end=-10),
        *bars("007.X", _generate_random_walk(rng, 260), end=-6),
        *bars("O'NE, TWO", _generate_random_walk(rng, 150), end=-20),
        *bars(
            "LEAP",
            _generate_random_walk(rng, 740),
            end=(datetime.date(2024, 2, 29) - TODAY).days,
        ),
        *bars("GAPS", closes_with_gaps, end=-3),
        *bars("aaa.x", _generate_random_walk(rng, 70)),
        *bars("SHORT", _generate_random_walk(rng, 3), end=-12),
        *bars("STRAY", [None] * 65),
    ]
    dividends = [None] * 20 + [0.5, NAN]
    return [
        *(
            row
            | _make_bar(rng, row["close"], 0.004)
            | {"dividends": rng.choice(dividends)}
            for row in base_bars
        ),
        *bars("PENNY", [rng.choice([0.25, 0.5]) for _ in range(200)], end=-8),
        *bars("FLAT", [1.0] + [2.5] * 170, end=-8),
    ]


def _make_price_feed(rng):
    rows = []
    for symbol in [*SYMBOLS[:6], "NEW", "STRAY"]:
        for offset in rng.choices(range(-25, 2), k=40):
            ts = make_timestamp(offset, rng.choice([0, 0, 540]))
            fetched_at = make_timestamp(offset + rng.randrange(3), 900)
            metadata = {
                "symbol": _maybe_lowercase(rng, symbol),
                "bar_size": "1d",
                "ts": ts,
                "fetched_at": fetched_at,
            }
            rows.append(metadata | _make_bar(rng, 50.0, 0.1))
    series = {
        ("AAA.X", "1s"): [None] * 70
        + _generate_random_walk(rng, 200)
        + [None] * 150
        + [0.0]
        + _generate_random_walk(rng, 150)
        + [None] * 30,
        ("AAA.X", "1D"): _generate_random_walk(rng, 25),
        ("FLAT", "5m"): [1.0] + [2.0] * 45,
        ("SHORT", "1m"): [3.0],
        ("STRAY", "1m"): [None] * 4,
    }
    for (symbol, bar_size), closes in series.items():
        timestamped_closes = [
            (make_timestamp(-5, 7 * i), close) for i, close in enumerate(closes)
        ]
        for ts, close in [
            *timestamped_closes,
            *rng.sample(timestamped_closes, len(timestamped_closes) // 8),
            (None, 1.0),
        ]:
            # Mix bars fetched before their start time, on time, and days late.
            fetched_at = make_timestamp(-5 + len(rows) % 5, 1439)
            metadata = {
                "symbol": _maybe_lowercase(rng, symbol),
                "bar_size": bar_size,
                "ts": ts,
                "fetched_at": fetched_at,
            }
            rows.append(metadata | _make_bar(rng, close, 0.005))
    return rows


def _make_dividend_feed(rng):
    def make_ex_times():
        return [
            None,
            *(
                make_timestamp(rng.randrange(-120, 0) // n, rng.randrange(1440))
                for n in (1, 9)
            ),
        ]

    return [
        {
            "symbol": _maybe_lowercase(rng, rng.choice([*SYMBOLS[:3], "NEW", "STRAY"])),
            "ex_time": rng.choice(make_ex_times()),
            "exchange_tz": rng.choice(TIME_ZONES),
            "dividends": _maybe_corrupt(rng, rng.random(), 0.2),
        }
        for _ in range(200)
    ]


def _make_news_articles(rng):
    texts = [
        "ÉCLAIR CO wins",
        "eclair loses",
        'a "B" {c}\nPenny',
        "100% flat",
        "o'ne, two",
        "",
        None,
        "tides " * 900,
    ]
    return [
        {
            "symbol": rng.choice(["AAA.X", "AAA.X", "AAA.X", *SYMBOLS]),
            "kind": rng.choice(
                ["company", "company", "industry", "industry", "prices"]
            ),
            "title": rng.choice(texts),
            "snippet": rng.choice(texts),
            "link": rng.choice([None, "", *(f"link{n}" for n in range(25))]),
            "date": rng.choice(
                [None, *map(day, range(-50, -2)), *map(day, range(-200, -150, 2))]
            ),
            "source": rng.choice([None, "Wire", "wire ", ""]),
        }
        for _ in range(300)
    ] + [{"symbol": "NEW", "kind": "industry", "date": day(3), "link": "ahead"}]


def _make_news_pages(rng):
    rows = [
        page("AAA.X", -60, [f"dated{i}"], date=text)
        for i, text in enumerate(DATE_TEXTS)
    ]
    rows = [row | {"fetched_at": datetime.datetime(2024, 3, 31, 1)} for row in rows]
    rows += [page("aaa.x", -60, []) | {"body": body} for body in NEWS_BODIES]
    rows += [
        page(_maybe_lowercase(rng, "AAA.X"), -7, [], kind="wire") | {"body": body}
        for body in WIRE_BODIES
    ]
    for _ in range(120):
        links = [
            rng.choice([None, *(f"link{n}" for n in range(60))])
            for _ in range(rng.randrange(5))
        ]
        symbol = _maybe_lowercase(rng, rng.choice([*SYMBOLS[:3], "STRAY"]))
        kind = rng.choice(["company", "industry"])
        status = rng.choice([200, 200, 200, 500, None])
        rows.append(
            page(
                symbol,
                -7 * rng.randrange(1, 8),
                links,
                status,
                kind,
                source=str(rng.random()),
            )
        )
    return rows


def _make_news_signals(rng, daily_bars):
    keys = [
        (row["symbol"], row["date"])
        for row in daily_bars
        if row["symbol"] not in ("aaa.x", "SHORT")
    ]
    keys = [
        (stock, date) for stock, date in keys if stock != "GAPS" or rng.random() < 0.9
    ]
    keys += [
        *rng.sample(keys, 60),
        ("AAA.X", None),
        ("NEW", None),
        ("FLAT", day(5)),
        ("FUTURE", day(40)),
    ]
    rows = [
        {"stock": _maybe_lowercase(rng, stock), "date": date}
        | {name: rng.uniform(-1, 1) for name in SIGNAL_FEATURES}
        for stock, date in keys
    ]
    return [
        signal("007.X", -12, NAN),
        *rows,
        signal("AAA.X", -14, None),
        signal("PENNY", -20, INF),
    ]


def _make_scorer_replies(rng):
    rows = [reply("STRAY", -i, response) for i, response in enumerate(RESPONSES)]
    for stock in ["AAA.X", "007.X", "NEW", "FLAT", "YESTERDAY"]:
        for offset in range(-15, 1):
            rows += [
                reply(
                    _maybe_lowercase(rng, stock), offset, make_reply_json(rng.random())
                )
                for _ in range(2)
            ]
            rows += [reply(stock, offset, status=rng.choice([500, None]))] * rng.choice(
                [0, 0, 0, 1, 2, 12]
            )
            rows += [reply(stock, offset, status=429)] * (rng.random() < 0.2)
    return rows


def _make_model_bundle(rng, features, seq_len):
    def make_random_scales(count):
        return [rng.uniform(0.5, 2) for _ in range(count)]

    magnitudes = [1e9 if name == "volume" else 50.0 for name in features]
    return {
        "features": features,
        "seq_len": seq_len,
        "end_date": day(-rng.randrange(40, 90)),
        "feature_mean": magnitudes,
        "feature_scale": magnitudes,
        "target_mean": [0.0, 0.01, -0.01],
        "target_scale": make_random_scales(3),
        "weights": [
            [rng.gauss(0, 0.001) for _ in range(seq_len * len(features))]
            for _ in TARGETS
        ],
    }


def _make_model_runs(rng):
    valid_bundle = _make_model_bundle(rng, ["close"], 2)
    invalid_overrides = [
        *({name: None} for name in valid_bundle),
        *[
            {"features": ["moon"]},
            {"features": [None]},
            {"seq_len": 0, "weights": [[]] * 3},
            {"feature_scale": [0.0]},
        ],
        *[
            {"feature_mean": [NAN]},
            {"target_scale": [1.0, INF, 1.0]},
            {"target_mean": [0.0]},
            {"weights": [[1.0]] * 3},
        ],
        *[{"weights": [[1.0, None]] * 3}, {"weights": [[1.0, 1.0], None, [1.0, 1.0]]}],
    ]
    input_specs = [
        (list(ALL_FEATURES), 30),
        (["atr", "close", "close"], 3),
        (["confidence"], 1),
        (["rsi14", "day"], 80),
    ]
    bundles = [
        (symbol, _make_model_bundle(rng, *input_specs[(i + n) % 4]))
        for i, symbol in enumerate(SYMBOLS)
        for n in range(3)
    ]
    bundles += [
        ("NEW", valid_bundle),
        ("FUTURE", None),
        *(("YESTERDAY", valid_bundle | override) for override in invalid_overrides),
    ]
    runs = []
    for run_index, (symbol, bundle) in enumerate(bundles):
        base_params = {
            "weight_decay": "0.8",
            "projection_size": "32",
            "hidden_size": "64",
            "num_layers": "2",
        }
        base_params |= {
            "seq_len": "30",
            "lr": "5e-4",
            "feature_columns": str([*BASE_FEATURES, "atr"]),
            "end_date": "2024",
        }
        duplicate_params = [
            (
                rng.choice(list(base_params)),
                rng.choice([None, "nan", "64.0", "[]", "['a',", "20240102", "0.9"]),
            )
        ]
        params = [
            {"key": key, "value": value}
            for key, value in [*base_params.items(), (None, "x"), *duplicate_params]
        ]
        runs.append(
            {
                "run_id": f"run{run_index:02d}",
                "symbol": symbol,
                "experiment": rng.choice(
                    ["candidate", "candidate", "retraining", "production"]
                ),
                "status": rng.choice(["FINISHED"] * 5 + ["FAILED"]),
                "started_at": make_timestamp(-30),
                "params": rng.choice([params] * 4 + [params[:-1], [], None]),
                "config": CONFIGS[run_index % len(CONFIGS)],
                "bundle": bundle,
            }
        )
    return runs


def _make_run_metrics(rng, runs):
    rows = []
    for run_id in [*(run["run_id"] for run in runs[:30]), "unknown"]:
        baseline = rng.choice([1.0, 0.0, -1.0])
        for name in rng.sample(
            ["val_loss", "train_loss", "return_2_test_loss", "Val_Loss"],
            rng.randrange(1, 5),
        ):
            for step in rng.choices(range(-1, 40), k=rng.choice([2, 60])):
                value = _maybe_corrupt(
                    rng, baseline + rng.choice([0, 0.0005, 0.001, 0.1]), 0.1
                )
                rows.append(
                    {"run_id": run_id, "step": step, "name": name, "value": value}
                )
    return rows


def _make_predictions(rng, runs):
    return [
        {
            "run_id": run["run_id"],
            "symbol": rng.choice([run["symbol"]] * 5 + ["AAA.X"]),
            "date": day(-rng.randrange(90)),
            "target": rng.choice([*TARGETS * 5, "return_9"]),
            "predicted": _maybe_corrupt(
                rng, rng.choice([0.0, rng.gauss(0, 0.02), rng.gauss(0, 0.02)]), 0.05
            ),
        }
        for run in [*runs[:15], {"run_id": "unknown", "symbol": "007.X"}]
        for _ in range(500)
    ]


def _make_registry_log(runs):
    def make_event(symbol, action, version, **fields):
        return {"symbol": symbol, "action": action, "version": version, **fields}

    rows = [make_event("AAA.X", "alias", 1, name="Production")]
    versions = {}
    for run in runs:
        versions[run["symbol"]] = versions.get(run["symbol"], 0) + 1
        rows.append(
            make_event(
                run["symbol"], "register", versions[run["symbol"]], run_id=run["run_id"]
            )
        )
    rows += [
        make_event(symbol, "stage", version, value="Production")
        for symbol in versions
        for version in (1, 2, 99)
    ]
    return rows + [
        make_event("007.X", "alias", 3, name="production"),
        make_event("007.X", "alias", 1, name="PRODUCTION"),
        make_event("007.X", "alias", 1, name="champion"),
        make_event("007.X", "alias", 2, name=None),
        make_event("PENNY", "alias", 3, name="production"),
        make_event("PENNY", "alias", 50, name="production"),
        make_event("FLAT", "stage", 2, value="Archived"),
        make_event("FLAT", "stage", 3, value="production"),
        make_event("LEAP", "register", 2, run_id="run00"),
        make_event("LEAP", "register", 40, run_id=None),
        make_event("LEAP", "register", 70, run_id="run01"),
        make_event("LEAP", "delete", 1, name="last_evaluated_run", value="ignored"),
        make_event("GAPS", "tag", 1, name="last_evaluated_run", value="first"),
        make_event("GAPS", "tag", 1, name="last_evaluated_run", value="second"),
        make_event("GAPS", "tag", 1, name="Last_Evaluated_Run", value="other"),
    ]
