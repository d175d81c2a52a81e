"""Edge-case input tables for tests. All data, including the malformed lines, is synthetic.

Keys are skewed, with a third of the rows sharing one symbol or account. The data includes frequent
null and non-finite numbers, duplicate rows and out-of-order arrival times. ``seq`` ranges from
negative values to integers too large for a double to represent exactly.
"""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

SYMBOLS = ["HOT"] * 6 + [
    "hot",
    "HOT ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    "CALM",
    "CALM",
    "FLAT",
    "BELOW",
    "PENNY",
]
INITIAL_PRICES = {"FLAT": 0.5, "BELOW": -7.0, "PENNY": 0.03, "CALM": 2500.0}
EDGE_CASE_NUMBERS = [0.0, -0.0, 1.0, -3.5, inf, -inf, nan]
UIDS = [1] * 12 + list(range(-2, 26))
NAMES = ["cbeeb"] * 5 + [
    "cbeeb ",
    "CBEEB",
    "cbeeb\u0301",
    "bfdcc",
    "100%_",
    "it's",
    "x" * 5000,
    "",
    " ",
    "\t",
    None,
]
SELL_THRESHOLDS = [
    None,
    0.0,
    -0.0,
    -0.05,
    0.0005,
    0.004,
    0.01,
    0.04,
    0.3,
    inf,
    -inf,
    nan,
]

START_TIME = datetime(2024, 4, 28, 22)

# The first timestamp falls in the daylight saving time gap of the large-scale session's time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2400, 2, 29),
]

MALFORMED_LINES = [
    None,
    "",
    "HOT",
    "HOT,1.5",
    "symbol,price,time",
    "HOT,,2024-05-01 00:00:00",
    "HOT,1,2023-02-29 00:00:00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    seqs = [
        *range(-900, 0, 3),
        *range(10**6, 10**6 + 1800, 2),
        *range(2**53, 2**53 + 300),
    ]
    ticks = _generate_ticks(rng, seqs)
    line_seqs = sorted(rng.sample([*seqs[-500:], *range(2**60, 2**60 + 900)], 1100))
    positions = _generate_positions(rng, seqs + line_seqs)
    tables = {
        "ticks": [*ticks, (-901, "ONCE", 4.0, START_TIME)],
        "tick_lines": _generate_lines(rng, line_seqs, ticks),
        "user_settings": [(uid, *_generate_settings(rng)) for uid in range(24)],
        "settings_changes": _with_duplicates(
            rng, [_generate_change(rng, change_id) for change_id in range(150)]
        ),
        "positions": _with_duplicates(rng, positions),
        "trade_log": _with_duplicates(rng, _generate_trades(rng, ticks, positions)),
        "tick_reviews": [
            (rng.choice(seqs), rng.choice([True, False, False, None]))
            for _ in range(60)
        ],
        "customers": _with_duplicates(
            rng, [(_maybe_null(rng, i % 70), rng.choice(NAMES)) for i in range(90)]
        ),
        "name_requests": list(enumerate([*NAMES[3:], "nobody"])),
    }
    tables["broker_lines"] = _generate_deliveries(Random(seed), tables["tick_lines"])
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_ticks(rng: Random, seqs: list[int]) -> list[tuple]:
    current_prices, ticks = dict(INITIAL_PRICES), []
    for i, seq in enumerate(seqs):
        symbol = rng.choice(SYMBOLS)
        volatility = {"FLAT": 0.0, "CALM": 0.001}.get(symbol, 0.012) * rng.choice(
            [0, 1, 1, 1, 4]
        )
        current_prices[symbol] = round(
            current_prices.get(symbol, 40.0) * (1 + rng.gauss(0, volatility)), 5
        )
        price = (
            rng.choice([*EDGE_CASE_NUMBERS, current_prices[symbol] * 10])
            if rng.random() < 0.03
            else current_prices[symbol]
        )
        ts = START_TIME + timedelta(minutes=4 * (i - rng.choice([0, 0, 0, 1, 2, 500])))
        ticks.append(
            (
                seq,
                symbol,
                price,
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.005 else ts,
            )
        )
    return ticks


def _generate_lines(
    rng: Random, seqs: list[int], archived_ticks: list[tuple]
) -> list[tuple]:
    """Generate raw feed lines. Times move in five-minute steps so that gaps often equal a threshold exactly."""
    received_at, lines = START_TIME, []
    for seq, symbol, price, ts in _generate_ticks(rng, seqs):
        received_at += timedelta(
            minutes=rng.choices([0, 5, -35, 120, 1440], [50, 50, 2, 0.5, 0.3])[0]
        )
        if ts not in EDGE_CASE_TIMESTAMPS:
            ts = received_at - timedelta(
                minutes=rng.choice([0, 0, 5, 10, 15, -5]),
                microseconds=rng.choice([0, 1]),
            )
        if rng.random() < 0.05:
            _, symbol, _, ts = rng.choice(
                [tick for tick in archived_ticks if tick[0] == seq] or archived_ticks
            )
        price_str = repr(price).replace("inf", "Infinity").replace("nan", "NaN")
        value = rng.choice(
            ["{},{},{}"] * 8 + ["{}, {}\t,\x01{} \r", "{},{},{},extra,,"]
        ).format(symbol, price_str, ts)
        retry_values = [line[2] for line in lines[-8:]] or [value]
        lines.append(
            (
                seq,
                received_at,
                rng.choice(
                    rng.choices([[value], retry_values, MALFORMED_LINES], [88, 10, 2])[
                        0
                    ]
                ),
            )
        )
    return lines


def _generate_deliveries(rng: Random, lines: list[tuple]) -> list[tuple]:
    """Generate broker records whose offsets overlap across partitions.

    A record may be redelivered much later with a different timestamp and payload.
    """
    offsets, records = dict.fromkeys([0, 1, 2, 33], 0), []
    for _, received_at, value in lines:
        partition = rng.choice([0, 0, *offsets])
        offsets[partition] += rng.choice([1, 1, 1, 4])
        records.append((received_at, value, partition, offsets[partition]))
        if rng.random() < 0.05:
            records += [
                *records[-3:],
                (received_at, rng.choice([value, None]), *rng.choice(records)[2:]),
            ]
    return [(2**53 - 600 + i, *record) for i, record in enumerate(records)]


def _generate_settings(rng: Random) -> tuple:
    funds = rng.choice(
        [None, -2.0, 0.0, inf, nan, 0.5, 45.0, 130.0, 1000.0, 1000.0, 77777.77]
    )
    buy_threshold = rng.choice(
        [None, -0.01, 0.0, -inf, inf, nan, 0.01, 0.02, 0.02, 0.025, 0.05, 0.5, 4.0]
    )
    name = rng.choice(["Ada", "Ada", "ada", "Ada ", "", "  ", "\t", None])
    return name, funds, buy_threshold, rng.choice(SELL_THRESHOLDS)


def _generate_change(rng: Random, change_id: int) -> tuple:
    op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
    changed_at = START_TIME + timedelta(minutes=200 * rng.randrange(-2, 60))
    return (
        change_id,
        rng.choice(UIDS),
        op,
        changed_at,
        *((None,) * 4 if op == "delete" else _generate_settings(rng)),
    )


def _generate_positions(rng: Random, seqs: list[int]) -> list[tuple]:
    def generate_position() -> tuple:
        price, quantity = (
            rng.choice([*EDGE_CASE_NUMBERS, *[rng.randrange(1, 90) / 2] * 20])
            for _ in range(2)
        )
        ts = START_TIME + timedelta(hours=rng.randrange(-48, 150))
        values = (
            rng.choice(UIDS),
            rng.choice([*SYMBOLS, "UNQUOTED"]),
            price,
            quantity,
            ts,
        )
        return (
            *(_maybe_null(rng, value) for value in values),
            rng.choice(SELL_THRESHOLDS),
            rng.choice(seqs),
        )

    return [generate_position() for _ in range(160)]


def _generate_trades(
    rng: Random, ticks: list[tuple], positions: list[tuple]
) -> list[tuple]:
    trades = [
        (uid, "someone", 9.0, "buy", symbol, quantity, ts, seq)
        for uid, symbol, _, quantity, ts, _, seq in positions[::2]
    ]
    for seq, symbol, price, ts in rng.choices(ticks[::6], k=600):
        quantity = rng.choice([*EDGE_CASE_NUMBERS, *[float(rng.randrange(1, 12))] * 40])
        cost = quantity * price + rng.choice([0, 0, 0.004, 0.006, -2])
        side = rng.choice(["buy", "sell"] * 9 + ["BUY", "sell "])
        values = rng.choice(UIDS[:18]), "someone", cost, side, symbol, quantity, ts
        trades.append(
            (
                *(_maybe_null(rng, value) for value in values),
                seq + rng.choice([0, 0, 0, 1]),
            )
        )
    return trades


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)
