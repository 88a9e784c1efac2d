from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions import numbers, text, times
from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.rows import row_to_json
from tallyhouse.functions.stemming import with_stems
from tallyhouse.sources.literals import from_rows


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column `x` and return a dict mapping each input to its result."""
    return dict(
        from_rows(spark, [(value,) for value in inputs], f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.000049999999999999999999999999999999999999999": Decimal(1),
        " 1.2e3 ": Decimal(1200),
        "99999999.99994": Decimal("99999999.9999"),
        "99999999.99995": None,
        "1e-999999999": Decimal(0),
        "0e999": Decimal(0),
        "1e999999999": None,
        "Infinity": None,
        "": None,
    }
    assert (
        evaluate_expression(
            spark, numbers.parse_decimal(col("x"), "decimal(12,4)"), expected
        )
        == expected
    )


def test_parse_whole_number_truncates_toward_zero(spark):
    expected = {
        "-12.75": -12,
        "0.99999999999999999999999999": 0,
        " +007 ": 7,
        "5.": 5,
        "1.239e2": 123,
        "0.99999999999999999999e0": 0,
        "1.299999999999999999999e1": 12,
        "-0.00012E+6": -120,
        "1" + "0" * 60 + "e-59": 10,
        "0e999999999999999999999": 0,
        "1e-999999999999999999999": 0,
        "1e999999999999999999999": None,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1 2": None,
        "١٢": None,
        "12\n": None,
        ".": None,
    }
    assert (
        evaluate_expression(spark, numbers.parse_whole_number(col("x")), expected)
        == expected
    )


def test_rounded_mean_avoids_double_rounding(spark):
    cases = [
        (Decimal("49999.99"), 10_000_000),
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (None, 0),
    ]
    totals = from_rows(spark, cases, "total decimal(38,2), n bigint")
    means = totals.select(numbers.rounded_mean(col("total"), col("n"), 2)).collect()
    assert [row[0] for row in means] == [0, Decimal("0.01"), Decimal("-0.01"), None]


def test_parse_timestamp_ntz_drops_utc_offset(spark):
    local_time = datetime(2026, 3, 8, 2, 30)
    expected = {
        "2026-03-08 02:30:00-05:00": local_time,
        "2026-03-08T02:30:00Z": local_time,
        "2026-03-08T02:30+0100": local_time,
        "2026-03-08T02:30:00.000001": local_time.replace(microsecond=1),
        "2026-03-08": None,
        "2026-02-30 09:30:00": None,
        "2026-03-08 25:00:00": None,
        "2026-03-08 02:30:00 UTC": None,
        "now": None,
    }
    assert (
        evaluate_expression(spark, times.parse_timestamp_ntz(col("x")), expected)
        == expected
    )


def test_time_expressions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 9, 500)
    x = col("x")
    expressions = struct(
        times.format_timestamp_micros(x),
        times.format_month("x"),
        times.time_bucket_start(x, 5),
        times.seconds_between(
            x, times.timestamp_literal(datetime(2024, 3, 10, 3, 30, 9))
        ),
        *times.month_bounds(lit(date(2024, 2, 3))),
    )
    assert tuple(
        evaluate_expression(spark, expressions, [dst_gap_time], "timestamp_ntz")[
            dst_gap_time
        ]
    ) == (
        "2024-03-10 02:30:09.000500",
        "2024-03",
        datetime(2024, 3, 10, 2, 30, 5),
        Decimal("3599.9995"),
        date(2024, 2, 1),
        date(2024, 2, 29),
    )


def test_bucketize_assigns_boundary_values_to_upper_bucket(spark):
    expected = {9: "low", 10: "middle", 20: "high", None: "high"}
    assert (
        evaluate_expression(
            spark,
            bucketize(col("x"), [(10, "low"), (20, "middle")], "high"),
            expected,
            "int",
        )
        == expected
    )


def test_capitalizes_only_first_character(spark):
    expected = {"mary ANN": "Mary ann", "éÉ": "Éé", "": "", None: None}
    assert evaluate_expression(spark, text.capitalize("x"), expected) == expected


def test_join_sorted_orders_values_and_skips_nulls(spark):
    rows = [(1, "b", 1), (1, None, 2), (1, "a", 3), (1, "b", 4), (2, None, 1)]
    df = from_rows(spark, rows, "g int, v string, n int")
    value = col("v")
    aggregated_df = df.groupBy("g").agg(
        text.join_sorted(value),
        text.join_sorted(value, "|", distinct=True),
        text.join_sorted(value, "", by=col("n")),
    )
    assert sorted(map(tuple, aggregated_df.collect())) == [
        (1, "a, b, b", "a|b", "bab"),
        (2, None, None, None),
    ]


def test_row_to_json_preserves_nulls_and_microseconds(spark):
    df = from_rows(
        spark,
        [(None, "é", datetime(2022, 1, 2, 3, 4, 5, 6))],
        "a int, b string, c timestamp_ntz",
    )
    assert (
        df.select(row_to_json(struct("*"))).first()[0]
        == '{"a":null,"b":"é","c":"2022-01-02T03:04:05.000006"}'
    )


def test_english_stems(spark):
    pairs = """
        caresses:caress ponies:poni ties:tie gas:gas gaps:gap kiwis:kiwi this:this status:status
        feed:feed agreed:agre sing:sing hopping:hop hoping:hope luxuriated:luxuri falling:fall sized:size
        cry:cri by:by say:say saying:say yelled:yell happy:happi
        consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
        consolation:consol consolatory:consolatori consolidating:consolid consolingly:consol
        conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constables:constabl constancy:constanc
        knackeries:knackeri knightly:knight knitting:knit knives:knive
        relational:relat rational:ration conditional:condit analogy:analog hopefulness:hope formative:format
        electrical:electr adoption:adopt opinion:opinion controlling:control roll:roll
        generously:generous communication:communic skies:sky dying:die news:news innings:inning proceeds:proceed
        academy:academi battle:battl dinosaur:dinosaur rockies:rocki
    """
    expected = dict(pair.split(":") for pair in pairs.split())
    vocabulary = from_rows(spark, [(word,) for word in expected], "word string")
    assert dict(with_stems(vocabulary, "word").collect()) == expected
