"""A hand-written test dataset covering boundary values and dirty data.

All names, emails and malformed strings are synthetic.
"""

from math import inf, nan

from tests.tables import make_bar, make_records, make_staged_file

# This local time falls in a daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = "2022-03-13 02:30:00"


def build_edge_case_tables() -> dict[str, list[dict]]:
    return (
        _films()
        | _build_customer_tables()
        | _build_rental_tables()
        | _build_order_tables()
        | _build_market_tables()
        | _build_download_tables()
        | _build_warehouse_tables()
    )


def _films():
    return {
        "film": make_records(
            "film_id title description categories length rating release_year",
            (
                1,
                "Twin",
                "The sea, the SEA's well-known edge",
                ["Animation", "Noir", "Animation"],
                59,
                "G",
                1901,
            ),
            (2, "Twin", None, ["Animation", None], 60, "pg", 2155),
            (3, "twin ", "", [], 119, None, 1900),
            (4, 'Ñu "2", 星の川', "of the", None, 120, "NC-17", 2156),
            (5, "é" * 255, "a\nb", ["animation"], None, "R ", None),
            (6, "x" * 256, "never stocked", [None], 1, "R", 2000),
            (7, "The", None, ["", "Noir Plus"], 200, "PG-13", 2000),
        ),
        "film_actor": make_records(
            "actor_id film_id first_name last_name",
            (1, 1, "mary ANN", "o'ÉXAMPLE"),
            (1, 1, "mary ANN", "o'ÉXAMPLE"),
            (1, 2, "mary ANN", "o'ÉXAMPLE"),
            (1, 7, "mary ANN", "o'ÉXAMPLE"),
            (1, 5, "Renamed", "Example"),
            (2, 1, "mary ANN", "o'ÉXAMPLE"),
            (3, 1, "Émile", ""),
            (3, 3, "Émile", ""),
            (4, None, "No", "Films"),
            (4, None, "No", "Films"),
            (5, 99, "Unknown", "Film"),
        ),
        "inventory": make_records(
            "inventory_id film_id store_id",
            (1, 1, 1),
            (2, 1, 1),
            (-3, 1, 1),
            (10_000_000, 1, 1),
            (4, 2, 2),
            (5, 3, 2),
            (6, 4, 1),
            (7, 99, 3),
            (8, 5, 1),
            (9, 7, 1),
        ),
    }


def _build_customer_tables():
    new_customer = {
        "store_id": 2,
        "first_name": "Zoë",
        "last_name": 'Q"\\',
        "address_id": 9,
    }
    statements = [
        ("UPDATE", 1, {"set_columns": ["email", "active"], "email": None, "active": 5}),
        ("UPDATE", 1, {"set_columns": ["first_name"], "first_name": None}),
        ("UPDATE", 1, {"set_columns": ["activebool", None]}),
        ("UPDATE", 1, {"set_columns": None, "changed_by": "clerk"}),
        (
            "UPDATE",
            1,
            {"set_columns": ["customer_id", "create_date", None], "store_id": 7},
        ),
        ("INSERT", 1, new_customer),
        ("DELETE", 1, {}),
        ("DELETE", 1, {}),
        ("UPDATE", 1, {"set_columns": ["active"], "active": 1}),
        ("INSERT", 1, {**new_customer, "address_id": None}),
        ("INSERT", 1, {**new_customer, "changed_at": "2022-08-03 01:02:03.000004"}),
        ("INSERT", 50, {**new_customer, "activebool": False}),
        ("DELETE", 9, {}),
        ("DELETE", 77, {}),
        ("MERGE", 2, {}),
        ("RENUMBER", 2, {"new_customer_id": 60}),
        ("RENUMBER", 60, {"new_customer_id": 2}),
        ("RENUMBER", 3, {"new_customer_id": 2}),
        ("RENUMBER", 2, {"new_customer_id": 61}),
        ("RENUMBER", 99, {"new_customer_id": 4}),
        ("RENUMBER", 60, {"new_customer_id": 5}),
        ("RENUMBER", 6, {"new_customer_id": None}),
    ]
    changes = [
        {"change_id": 10 * index - 30, "op": op, "customer_id": customer_id, **values}
        for index, (op, customer_id, values) in enumerate(statements)
    ]
    return {
        "renter": make_records(
            "customer_id first_name email phone activebool active postal_code city",
            (1, "Ann", "a@example.test", "1", True, 1, "007", "Dordra"),
            (2, " Bo ", " A@EXAMPLE.test ", " 2", True, 0, "-12.75", "Dordra"),
            (3, "", "", "2 ", False, 1, " 1e3 ", "dordra"),
            (4, "Cy\r\nDee", "", "", False, None, "48213-0071", ""),
            (5, 'E,"e"', None, " ", True, None, "NaN", "Ébora "),
            (6, "Flo", "1", "6", True, 1, "9223372036854775808", "Ébora"),
            (7, "Gus", "g@example.test", "7", True, 1, ".5", "Ébora"),
            (-8, "Hal", "g@example.test", "8", True, 1, None, "\\N"),
            (9, "Ivy", "i@example.test", "9", True, 1, "", "Ébora"),
        ),
        "renter_changes": changes[::-1] + changes[:3],
    }


def _build_rental_tables():
    payments = [
        *((1, 1, "4.00", f"2022-04-{day:02d}") for day in range(1, 31)),
        (1, 1, "-1.00", "2022-04-30 23:59:59.999999"),
        (2, 2, "49.99", "2022-06-01"),
        (3, 3, "50.00", "2022-06-01 00:00:00.000001"),
        (4, 4, "100.00", "2021-12-31 23:59:59.999999"),
        (5, 5, "100.01", "2024-02-29"),
        (6, 6, "200.00", DST_GAP_TIMESTAMP),
        (7, 404, "0.00", "2022-07-01"),
        (99, 7, "100.00", "2022-05-01"),
        (2, 11, "0.00", "2022-07-02"),
    ]
    return {
        "rental": make_records(
            "rental_id customer_id inventory_id rental_date return_date",
            (1, 1, 1, "2022-04-01", "2022-04-04 23:59:59.999999"),
            (2, 2, 1, "2022-04-01", "2022-04-05"),
            (3, 3, 4, "2022-06-01", "2022-07-01"),
            (4, 4, 5, "2022-06-01 00:00:00.000001", None),
            (5, 5, 6, "2021-12-31 23:59", "2022-01-01 00:01"),
            (6, 6, 7, "2022-05-01", "2022-04-20"),
            (7, 1, 404, "2022-05-01", None),
            (8, 99, 2, DST_GAP_TIMESTAMP, None),
            (9, 99, 2, DST_GAP_TIMESTAMP, None),
            (10, 3, 2, "2022-01-01", None),
            (11, 3, 9, "2022-07-01", "2022-07-09"),
            (1000, 7, 2, "2022-07-01", "2022-07-02"),
            (-1001, 7, 4, "2022-03-12", "2022-03-16"),
            (2**62, 7, 4, "2022-07-01", "2022-07-02"),
        ),
        "payment": make_records(
            "payment_id customer_id rental_id amount payment_date",
            *((index // 2, *payment) for index, payment in enumerate(payments)),
        ),
    }


def _build_order_tables():
    columns = "order_id customer_name amount created_at"
    shared_rows = [
        (-1, "a|b", "99999999.99", "2024-03-31"),
        (0, None, None, None),
        (99, "x\ny", "-0.01", DST_GAP_TIMESTAMP),
    ]
    changes = make_records(
        "change_id op order_id old_order_id customer_name",
        (1, "INSERT", 0, None, "over an existing key"),
        (2, "UPDATE", 700, 100, "moved"),
        (3, "DELETE", 700, None, None),
        (4, "UPDATE", 700, 700, "back"),
        (5, "UPDATE", None, 101, "no key"),
        (6, "UPSERT", 102, None, "unknown operation"),
        (7, "INSERT", 701, 103, "old key of an insert"),
        (8, "DELETE", 404, None, None),
    )
    return {
        "source_orders": make_records(
            columns,
            *shared_rows,
            (100, "", "1.00", "2024-03-31 00:00:00.000001"),
            (101, "Ann 1", "23.00", "2024-01-01"),
            (102, "ann", "1.00", "2024-01-01 00:00:04.999999"),
            (103, "Tied", "1.00", "2024-05-01"),
            (300, None, None, "2024-05-01"),
        ),
        "replica_orders": make_records(
            columns,
            *shared_rows,
            (100, None, "1.00", "2024-03-31"),
            (101, "Ann ", "123.00", "2024-01-01"),
            (102, "ANN", "1.00", "2024-01-01 00:00:05"),
            (-101, "Left over", "5.00", "2024-05-01 00:00:00.5"),
        ),
        "order_changes": changes[::-1] + changes[:2],
    }


def _build_market_tables():
    ohlc = {"open": 1, "high": 2, "low": 0.5, "close": 1.5}
    profile = {"ticker": "ACME", "fetch_timestamp": "2026-03-05T15:45:00.981477"}
    return {
        "staged_files": [
            make_staged_file(
                1,
                *(
                    make_bar(minute=minute, **ohlc, volume=10.0)
                    for minute in range(30, 42)
                ),
            ),
            make_staged_file(
                2,
                make_bar(open=9),
                make_bar("acme", open="1.00005"),
                make_bar("ACME ", close=nan, volume=2.5),
            ),
            make_staged_file(
                3,
                make_bar(None),
                make_bar("X" * 21),
                make_bar(minute=50, open=inf),
                make_bar(minute=50, volume=1e19),
                7,
                None,
            ),
            make_staged_file(
                4,
                make_bar(minute=50, high="n/a"),
                make_bar(minute=50, low=-0.03125),
                make_bar(timestamp="2026-02-30 09:30:00"),
            ),
            make_staged_file(
                5,
                make_bar(**ohlc, volume=50),
                make_bar(minute=32, **ohlc, volume=49),
                make_bar(minute=40),
                feed="5min",
            ),
            make_staged_file(
                6,
                make_bar("ACME ", **ohlc),
                make_bar("acme"),
                make_bar("😀" * 20),
                feed="5min",
            ),
            make_staged_file(
                7,
                {**profile, "marketCap": 1200.5, "sector": ""},
                {**profile, "marketCap": 1},
                feed="fundamental",
            ),
            make_staged_file(
                8, {**profile, "ticker": "ONLY", "sector": nan}, feed="fundamental"
            ),
            make_staged_file(0, {**profile, "sector": "s" * 101}, feed="fundamental"),
            make_staged_file(9),
            make_staged_file(10, make_bar("OTHER"), feed="hourly"),
            *make_records(
                "file_id body",
                (11, None),
                (12, ""),
                (13, '[{"ticker": "CUT'),
                (14, '{"error": "busy"}'),
            ),
        ],
        "quote_downloads": make_records(
            "row_id download_id frequency tickers bar_time open_1 adj_close_1 open_2 volume_2",
            (1, 1, "1min", ["A", "B"], "2026-03-10 09:31", 1.00005, None, nan, nan),
            (2, 1, "1min", ["A", "B"], "2026-03-10 09:30", 2.0, None, 3.0, 2.5),
            (3, 2, "1min", ["A", "A"], "2026-03-10 09:31", 4.0, None, 5.0, nan),
            (4, 2, "1min", ["C", None], "2026-03-08 02:30", nan, 1.0, 6.0, 1.0),
            (5, 3, "5min", ["A", "B"], "2026-03-10 09:30", 7.0, None, 7.0, 1.0),
            (6, 3, "5min", ["A", "B"], "2026-03-10 09:35", inf, None, 8.0, 1e19),
            (
                7,
                4,
                "1 hour/x",
                ["A", "X" * 21],
                "2026-03-10 09:00:00.25",
                9.0,
                None,
                9.0,
                1.0,
            ),
            (8, 5, "15min", [], None, None, None, None, None),
        ),
    }


def _build_download_tables():
    earlier_time = "2026-03-08 02:30"
    later_time = "2026-03-08 02:31"
    return {
        "quote_frames": make_records(
            "row_id frame_id bar_time cells",
            (
                1,
                2,
                earlier_time,
                [
                    (None, "Open", 1.0),
                    ("ACME", "Open", 2.0),
                    None,
                    ("acme", "Volume", 2.5),
                ],
            ),
            (
                2,
                2,
                later_time,
                [
                    (None, "Close", nan),
                    (None, "Close", 3.0),
                    ("ONLY", "Adj Close", 1.0),
                    ("X", None, 1.0),
                ],
            ),
            (
                3,
                1,
                earlier_time,
                [
                    ("acme", "Low", inf),
                    ("B", "open", 5.0),
                    ("B", "High", 1.00005),
                    ("X" * 21, "Low", 1.0),
                ],
            ),
            (
                4,
                1,
                earlier_time,
                [
                    ("B", "High", 9.0),
                    ("C", "Volume", 1e19),
                    ("D", "Open", None),
                    ("E", "Adj Close", inf),
                ],
            ),
            (5, 3, None, [("F", "Open", 1.0)]),
            (6, 4, later_time, None),
        ),
        "company_profiles": make_records(
            "profile_id ticker body",
            (1, "ACME", '{"marketCap": Infinity}'),
            (
                2,
                "ACME",
                '{"ticker": "NO", "marketCap": "7.5", "trailingPE": 1.005, "sector": "", "x": {"sector": 1}}',
            ),
            (3, "ACME", '{"marketCap": 1}'),
            (4, "acme", " {}\n"),
            (
                5,
                "NAN",
                '{"marketCap": NaN, "trailingPE": "NaN", "sector": "NaN", "MARKETCAP": 3}',
            ),
            (6, "LIST", "[{}]"),
            (7, "MORE", "{} {}"),
            (8, "CUT", '{"marketCap": 1'),
            (9, "NONE", None),
            (10, "X" * 21, "{}"),
            (11, "BIG", '{"dividendYield": 10000}'),
            (12, "TEXT", '"{}"'),
        ),
    }


def _build_warehouse_tables():
    return {
        "lineitem": make_records(
            "l_orderkey l_partkey l_linenumber l_quantity",
            (1, 1, 1, 2.0),
            (1, 1, 1, 2.0),
            (1, 2, None, nan),
            (2, 2, 1, 3.0),
            (2, 3, 2, 1.0),
            (3, 4, 1, inf),
            (3, 5, 2, 1.0),
            (4, 1, 1, 5.0),
            (5, 2, 1, 1.0),
            (404, 1, 1, 1.0),
            (1, None, 3, 1.0),
        ),
        "part": make_records(
            "p_partkey p_name p_type p_retailprice",
            (1, "bolt", ' a,"b" ', 1.5),
            (2, "bolt", "", 2.0),
            (3, None, None, nan),
            (4, "nut", "x\r\ny", 1.0),
            (5, "nut", None, 4.0),
        ),
        "orders": make_records(
            "o_orderkey o_custkey o_orderdate",
            (1, 1, "2023-12-31"),
            (2, 2, "2024-02-29"),
            (3, -3, None),
            (4, None, "2024-03-01"),
            (5, 404, "2024-08-31"),
        ),
        "customer": make_records(
            "c_custkey c_name c_nationkey c_acctbal c_mktsegment",
            (1, "Same", 1, 0.0, "Sales"),
            (2, "Same", 1, 0.005, "Sales"),
            (-3, None, 404, nan, None),
            (4, "Rich", None, 1e9, "IT"),
            (5, "Poor", 1, -50_000.01, "sales"),
        ),
        "supplier": make_records(
            "s_suppkey s_name s_nationkey", (1, "Ann", 1), (2, None, 1), (3, "Bo", None)
        ),
        "nation": make_records("n_nationkey n_name n_regionkey", (1, "Dordra", 1)),
        "region": make_records("r_regionkey r_name", (1, "Nowhere")),
        "events": make_records(
            "event_id event_type value",
            (1, "a", -2.0),
            (1, "a", -2.0),
            (2, "a", 5.0),
            (3, "b", nan),
            (4, "b", inf),
            (5, None, 1e120),
            (6, None, None),
        ),
    }
