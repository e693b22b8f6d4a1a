from clicktide.sources.behavior_log import load_behavior_log, parse_behavior
from clicktide.sources.keyed_lines import parse_keyed_lines
from clicktide.sources.visit_csv import FIELDS, parse_visit_csv
from tests.support import assert_rows, create_dataframe

# The malformed lines in this file are synthetic.


def _assert_parse_results(spark, parse, columns, valid_cases, invalid_lines):
    accepted_df, rejected_df = parse(
        create_dataframe(spark, "line string", zip([*valid_cases, *invalid_lines])),
        "line",
    )
    assert_rows(accepted_df.select(*columns), valid_cases.values())
    assert_rows(rejected_df, zip(invalid_lines))


def test_parse_behavior(spark):
    valid_cases = {
        "1,2,3,pv,7": ("1", "2", "3", "pv", 7000),
        ",,,,0": ("", "", "", "", 0),
        ' 1,"2",é,PV,9999999999,more,fields': (
            " 1",
            '"2"',
            "é",
            "PV",
            9_999_999_999_000,
        ),
    }
    invalid_timestamps = ["", "-7", "+7", "7.5", " 7", "7 ", "12345678901", "٧"]
    invalid_lines = [
        None,
        "",
        "1,2,3,7",
        "1;2;3;pv;7",
        *(f"1,2,3,pv,{ts}" for ts in invalid_timestamps),
    ]
    _assert_parse_results(spark, parse_behavior, ["*"], valid_cases, invalid_lines)


def test_parse_keyed_lines(spark):
    valid_cases = {
        "a 1": ("a", 1000),
        " 2": ("", 2000),
        "a\tb 3 more words": ("a\tb", 3000),
    }
    _assert_parse_results(
        spark,
        parse_keyed_lines,
        ["*"],
        valid_cases,
        ["", "a", "a  1", "a\t1", " a 1", "a 1.5"],
    )


def test_parse_visit_csv(spark):
    long_url = 'x,""' * 20_000
    valid_cases = {
        "ann,/a": ("ann", "/a", None),
        ',"",': (None, None, None),
        '"Lee, ""Al""",""""," 9"': ('Lee, "Al"', '"', " 9"),
        r"$1,\n,x": ("$1", r"\n", "x"),
        f'a,"{long_url}"': ("a", long_url.replace('""', '"'), None),
    }
    invalid_lines = [
        "",
        "ann",
        "a,b,c,d",
        'a,"open',
        'a,b"c',
        'a,"b"c',
        'a, "b"',
        '"a,b"',
    ]
    _assert_parse_results(spark, parse_visit_csv, FIELDS, valid_cases, invalid_lines)


def test_load_behavior_log_quarantines_invalid_lines_unchanged(spark, tmp_path, target):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("1,2,3,pv,7\r\n\n broken \n")
    actions_df = load_behavior_log(spark, str(tmp_path / "logs"), target)
    assert_rows(actions_df, [("1", "2", "3", "pv", 7000)])
    assert_rows(spark.read.text(target), [("",), (" broken ",)])
