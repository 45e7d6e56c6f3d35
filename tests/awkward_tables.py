"""Small input tables covering edge cases. All rows, including malformed ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import make_census_line

NAN, INF = math.nan, math.inf
SYMBOLS = ["AAA", "BB", "C", "SS", "FLAT"]


def make_edge_case_rows():
    """Return rows keyed by table name. Most tables are skewed, with a third duplicating one row."""
    rng = random.Random(7)
    requests = _make_requests()
    return {
        "census_lines": _add_skew(_make_census_lines(rng)),
        "county_lines": _add_skew(_make_county_lines()),
        "message_lines": _add_skew(_make_message_lines(rng)),
        "daily_quotes": _add_ids(_add_skew(_make_daily_quotes(rng))),
        "index_quotes": _add_ids(_add_skew(_make_random_quotes(rng, ["^ONE", "^TWO"]))),
        "key_arrivals": _make_key_arrivals(rng),
        "invest_requests": requests,
        "risk_cells": _add_skew(_make_risk_cells(rng, requests)),
        "holding_lines": _add_skew(_make_holding_lines()),
        "hashtag_lists": _make_hashtag_lists(),
        "dashboards": _add_skew(_make_dashboards()),
        "employee_lines": _add_skew(_make_employee_lines()),
    }


def _add_skew(rows):
    return rows + [rows[1]] * (len(rows) // 2)


def _make_census_lines(rng):
    population_by_fips = {
        "00001": {1969: 100, 1970: 110, 2001: 110, 2010: 99, 2011: 198},
        "00002": {1990: 50, 2011: 75},
        "00003": {1969: 80, 1970: 100},
        "00004": {2011: 40},
        "00005": {1969: 10, 1970: 0, 2001: 20, 2011: 30},
        "00006": {1968: 7, 1969: 0, 1990: 0, 2011: 0, 2012: 5},
        "00007": {1969: 9, 1980: 9, 1990: 9, 2011: 9},
        "é😀\t 8": {1969: 3, 1990: 6, 2000: 1, 2011: 12},
    }
    lines = [
        make_census_line(f, y, n)
        for f, totals in population_by_fips.items()
        for y, n in totals.items()
    ]
    lines += [make_census_line("00009", 2011, 99_999_999, sex=2, race=2)] * 30
    for _ in range(600):
        lines.append(
            make_census_line(
                f"{rng.randrange(10, 25):05d}",
                rng.choice([1969, 1975, 1990, 2001, 2002, 2011]),
                rng.choice([0, rng.randrange(500)]),
                sex=rng.choice([1, 2, 9]),
                race=rng.choice([0, 1, 2, 3]),
                age=rng.choice([-5, 15, 20, 40, 45, 490]),
                state=rng.choice(["AA", "aa", "  "]),
                origin=rng.choice([0, 1]),
            )
        )
    valid = make_census_line("00001", 1975, 105)
    lines += [
        "",
        " ",
        valid[:25],
        f" {valid}",
        f"{valid} revised",
        valid[:20] + "٣" + valid[21:],
    ]
    lines += [
        valid[:18] + "+0000105",
        valid[:18] + "     105",
        "YEARSTCOUNTOFROSAGPERSONS_",
    ]
    file_names = ["01", "a b.txt", "x/y%20+z.txt", "_late.txt", "pop=1:2.txt"]
    return [(rng.choice(file_names), line) for line in lines]


def _make_county_lines():
    valid = [f"ZZ,County {number},00,{number:03d}" for number in range(1, 22)]
    edge_cases = [
        "ZZ,Twin,000,01,extra",
        ",,00,002",
        'ZZ,"Quoted" \\ ,00,003,,,',
        "ZZ,A, City of,00,004",
    ]
    edge_cases += ["Z\tZ,\tTabbed\t,00,010"]
    return [
        *valid,
        *valid[:2],
        *edge_cases,
        "",
        ",,,",
        "ZZ,Short,00,",
        "ZZ,No state code,,00005",
    ]


def _make_message_lines(rng):
    timestamp = "2013-03-05 09:15:00"
    lines = [
        f"1\t7\tbuy $aaa now\t{timestamp}",
        f"2\t7\t$AAA, $bb $C $bb\t{timestamp}",
        f"3\t8\t$TOOLONG costs $5\t{timestamp}",
        "4\t8\t$C",
        "5\t8\t$C\t",
        "6\t8\t$C\t\tlate field",
        f"0\t\t$C\t{timestamp}\textra",
        f'007\t 9 \t "$x" \\ 😀 $ß #straße \t{timestamp}',
        f"7\t9\t$ﬁ\u000b$bb\u000c#a\t{timestamp}",
        f"8\t9\ta $AAA $BB $C\u0085 $C \t{timestamp}",
        f"9223372036854775807\t\t$NOONE\t{timestamp}",
        f"9223372036854775808\t9\t$AAA\t{timestamp}",
        f"-1\t9\t$AAA\t{timestamp}",
        f"+1\t9\t$AAA\t{timestamp}",
        f" 1\t9\t$AAA\t{timestamp}",
        f"10\t$AAA\tno tag\t{timestamp}",
        "11\t9\t$AAA\t2013-02-30 09:00:00",
        "12\t9\t$AAA\t2013-03-05 24:00:00",
        "13\t9\t$AAA\t2013-3-5 09:00:00",
        "14\t9\t$AAA\t2013-03-10 02:30:00",
        "15\t9\t$AAA\t1999-12-31 23:59:59",
        "id\tuser_id\tbody\tcreated_at",
        "",
    ]
    words = (
        [f"#t{n}" for n in range(11)]
        + [f"${s}" for s in SYMBOLS]
        + ["#t0.", "x#t1", "#", "so"]
    )
    for _ in range(300):
        body = " ".join(rng.choices(words, k=rng.choice([1, 2, 4, 12])))
        created_at = datetime(2013, 3, 1) + timedelta(hours=rng.randrange(200))
        message_id = rng.randrange(200)
        user_id = rng.choice(["", "u1", "U1", "é"])
        lines.append(f"{message_id}\t{user_id}\t{body}\t{created_at}")
    file_names = [
        "2013-03-05/09.tsv",
        "2013-03-05/10.tsv",
        "2013-03-06/09.tsv",
        "late 100%.tsv",
    ]
    return [(rng.choice(file_names), line) for line in lines + lines[:40]]


def _make_random_quotes(rng, symbols):
    rows = []
    for symbol in symbols:
        price = rng.uniform(20, 60)
        for offset in range(0, 520, 3):
            day = date(2012, 9, 20) + timedelta(offset)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                open_price = price
                price = round(price * rng.uniform(0.95, 1.05), 1)
                close_price = rng.choice(
                    [price] * 30 + [open_price, None, NAN, INF, 0.0, -1.0]
                )
                if symbol == "FLAT":
                    open_price = close_price = 50.0
                quote_date = rng.choice([str.lower, str.upper])(
                    f"{day.day}-{day:%b-%y}"
                )
                rows.append(
                    (
                        symbol,
                        quote_date,
                        open_price,
                        INF,
                        NAN,
                        close_price,
                        rng.choice([None, 2**40, 5]),
                    )
                )
    return rows


def _add_ids(rows):
    return [((index - 100) * 700_001, *row) for index, row in enumerate(rows)]


def _make_daily_quotes(rng):
    rows = _make_random_quotes(rng, SYMBOLS)
    rng.shuffle(rows)
    dates = [
        None,
        "",
        "Date",
        "31-feb-13",
        "29-feb-13",
        "29-feb-12",
        "0-jan-13",
        "2013-01-13",
    ]
    dates += [
        "01-Jan-13",
        " 1-jan-13",
        "1-june-13",
        "1-jan-2013",
        "1-jan-99",
        "1-ſep-13",
        "-13",
    ]
    rows += [("odd", quote_date, 1.0, 1.0, 1.0, 2.0, 1) for quote_date in dates]
    last_closes = {
        "P1": 50.0,
        "P2": 50.0,
        "P3": 49.005,
        "p4": 51.0,
        "é 5": 0.001,
        '"6"': 101.0,
    }
    rows += [
        (symbol, "31-dec-13", None, None, None, c, None)
        for symbol, c in last_closes.items()
    ]
    rows += [("AGAIN", "2-jan-13", 5.0, 5.0, 5.0, 5.0 + n % 3, 1) for n in range(12)]
    rows += [("", f"{day}-may-13", 1.0, 1.0, 1.0, float(day), 0) for day in (1, 2)]
    return rows


def _make_key_arrivals(rng):
    start = datetime(2014, 1, 4, tzinfo=timezone.utc)
    keys = [7] * 30 + [0, -7, 2**63 - 1, -(2**63), None]
    rows = []
    for index in range(3000):
        key = (
            rng.choice(keys) if rng.random() < 0.4 else rng.randrange(-(10**12), 10**12)
        )
        seen_at = start + timedelta(
            days=rng.choice([0, 1, 8, 9, 20]), hours=rng.uniform(0, 24)
        )
        feed = rng.choice(["web", "Web", "", None])
        rows.append((key, feed, None if rng.random() < 0.02 else seen_at, index // 500))
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    midnight = datetime(2014, 1, 13, tzinfo=timezone.utc)
    rows += [
        (None, "idle", start, -1),
        (41, "lone", midnight, 9),
        (7, "web", before_epoch, 9),
    ]
    return rows


def _make_requests():
    stock_pair = [("AAA", 27.0), ("BB", 41.0)]
    rows = [
        (1000.0, 1.0, [("AAA", 27.0), ("BB", 64.0), ("C", 41.0), ("SS", 52.0)]),
        (1000.0, 5.0, [("AAA", 23.3), ("BB", 27.4), ("FLAT", 51.2)]),
        (23.0, 1.0, [("AAA", 2.0), ("AAA", 3.0), ("BB", 5.0)]),
        (100.0, 0.0, [("AAA", 10.0), ("AAA", 10.0), ("C", 10.0)]),
        (10.0, 300.0, [("C", 4.0), ("BB", 30.0), ("AAA", 9.0)]),
        (0.0, 0.0, stock_pair),
        (-0.0, 30.0, stock_pair),
        (5.0, 1.0, stock_pair),
        (100.0, 2.0, [("AAA", 33.0)]),
        (100.0, 2.0, [("AAA", 34.0)]),
        (2.01, 0.004, [("P1", 1.005), (None, 0.01)]),
        (120.0, 3.0, [("unlisted", 9e13), ("BB", 40.0), ("é 5", 60.0)]),
        (300.0, 10.0, [(SYMBOLS[n % 4], 95.0 + 7 * n) for n in range(8)]),
        (20.0, 1.0, [(None, 9.0 + n / 4) for n in range(19)]),
        *[(200.0, 10.0, stock_pair)] * 7,
        *[(cash, 1.0, stock_pair) for cash in (None, NAN, INF, -1.0)],
        *[(100.0, error, stock_pair) for error in (None, NAN, INF, -0.001)],
        *[
            (100.0, 1.0, [("SS", 5.0), ("odd", p)])
            for p in (None, NAN, INF, 0.0, 0.0099, -3.0)
        ],
        *[(100.0, 1.0, stocks) for stocks in (None, [], [None], [("AAA", 5.0), None])],
    ]
    return [(index - 3, *row) for index, row in enumerate(rows)]


def _make_risk_cells(rng, requests):
    cells = {}
    for request_id, _, _, stocks in requests:
        positions = range(1, len(stocks or []) + 1)
        for i in positions:
            for j in positions:
                cells[request_id, i, j] = round(
                    rng.uniform(-0.2, 0.5) + 0.3 * (i == j), 3
                )
    cells.update({key: 0.25 for key in cells if key[0] == 0})
    cells.update({key: 0.0 for key in cells if key[0] == 17})
    cells.update(
        {(11, 1, 2): None, (12, 2, 2): NAN, (13, 3, 1): 0.1, (13, 0, 10**6): None}
    )
    missing = [(14, 2, 1), (15, 1, 1), (15, 1, 2), (15, 2, 1), (15, 2, 2)]
    rows = [(*key, value) for key, value in cells.items() if key not in missing]
    return rows + rows[::5] + [(999, 1, 1, 0.5)]


def _make_holding_lines():
    valid = ["1\t0\t6\t14", "1\t0\t6\t14", "1.\t.0\t+6\t1.4E1\t\t", " 1 \t0\t6\t14  "]
    valid += ["0\t0\t0\t0", "-0\t0\t0\t0", "27\t-72\t36\t76", "0.5\t-2\t3\t1e100"]
    invalid = [
        "1e200\t0\t0\t0",
        "1e999\t0\t0\t0",
        "NaN\t1\t1\t1",
        "1d\t1\t1\t1",
        "0x1\t1\t1\t1",
    ]
    return [
        *valid,
        *invalid,
        "1\t2\t3",
        "1\t2\t3\t4\t5",
        "\t1\t2\t3",
        "1\t2\t3\t4\t ",
        "1,2",
        "",
    ]


def _make_hashtag_lists():
    lists = [
        None,
        [],
        [None],
        ["#a"],
        ["#a", "#a", "#a", "#a", "#a", "#a"],
        ["", " ", None],
    ]
    lists += [
        ["#a", None, "#b", "", "#A", " #a ", "#straße", "#STRASSE", "\t#a", "😀😀"]
    ]
    lists += [[f"#n{number % 19}" for number in range(22)]]
    return list(enumerate(lists, -1))


def _make_dashboards():
    edge_cases = [
        (None, None),
        ("", ""),
        (None, "ads"),
        ("a", None),
        (" ", " "),
        ('"q', "\\N"),
    ]
    edge_cases += [("a", "Ads"), ("a", "ads"), ("a", "ads"), ("null", "ads ")]
    edge_cases += [("😀", "\U0001f600"), ("#", "Ａ")]
    return edge_cases + [
        (f"board {number % 7}", f"team {number % 14}") for number in range(60)
    ]


def _make_employee_lines():
    valid = [
        "ann 20 1000",
        "bo   21 1000",
        "cy 26 2000.5",
        "di 27 3000",
        "bo   21 1000",
    ]
    valid += [
        " Øy\t \x01+21\t 4.15e4 note",
        'e"\\ 025 -5.',
        "fay \t 22 .5",
        "big 23 1.7e308",
    ]
    valid += ["tab\tinside 24 1"]
    invalid = [
        "gil\t22\t100",
        "hal 22.5 1",
        "ivy 99999999999 1",
        "jo 22 1,5",
        "kit 22 NaN",
        "lu 22",
    ]
    return [
        *valid,
        *invalid,
        "mo 22 1e999",
        "two names 22 1",
        "name age income",
        "",
        "  ",
    ]
