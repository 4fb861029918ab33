"""Loading delivered survey files: line breaks in fields, and records with too few, too many or wrong cells."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storelens.plans.survey import MALFORMED, SURVEY_TEXT_COLUMNS, load_survey_file


def test_every_record_is_loaded_or_kept_as_text(spark, tmp_path):
    # Made-up records, some damaged on purpose.
    good = ['"a ""b"", c"', "By Age", "", '"30 -\n39 years"', "3.0", "41", "", "6/1/2022", "", "2.5", "-2.5", "", "", "", "1", "0"]
    surplus, short = [*good, "x"], good[:-1]
    wrong_number, wrong_int = [*good[:9], "two", *good[10:]], [*good[:5], "4x", *good[6:]]
    commas = [[*good[:9], cell, *good[10:]] for cell in ('"1,234"', '"1,2,3"', '"1,234.5"')]
    bad = [",".join(r) for r in (surplus, short, wrong_number, wrong_int, *commas)]
    delivered = tmp_path / "survey.csv"
    delivered.write_text("\n".join([",".join(SURVEY_TEXT_COLUMNS), bad[0], ",".join(good), *bad[1:]]) + "\n")
    rows = load_survey_file(spark, str(delivered), "t_survey_file", str(tmp_path / "out")).collect()
    assert sorted(r[MALFORMED] for r in rows if r[MALFORMED]) == sorted(bad)
    assert all(set(r[:-1]) == {None} for r in rows if r[MALFORMED])
    loaded, = [r for r in rows if not r[MALFORMED]]
    assert (loaded.indicator, loaded.subgroup, loaded.state) == ('a "b", c', "30 -\n39 years", None)
    assert (loaded.phase, loaded.value, loaded.low_ci, loaded.time_period) == (Decimal(3), Decimal(3), Decimal(-3), 41)
    assert spark.read.parquet(str(tmp_path / "out" / "report")).first()[:] == (8, 1, 7)


def test_a_file_too_large_for_one_task_is_refused(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(",".join(SURVEY_TEXT_COLUMNS) + "\n")
    with pytest.raises(ValueError, match="a.csv has more than 10 bytes"):
        load_survey_file(spark, str(tmp_path / "files"), "t_survey_large", str(tmp_path / "out"), max_file_bytes=10)
    assert not (tmp_path / "out").exists()
