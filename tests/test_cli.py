from clubpulse.__main__ import available, main


def test_lists_every_standard_report(capsys):
    names = available()
    assert {"weekly_compliance", "event_details", "checkin_change_job",
            "live_weekly_checkin_counts"} <= set(names)
    main(["--list"])
    assert "weekly_compliance" in capsys.readouterr().out.split()


def test_runs_a_report(spark, small_dir, tmp_path):
    main(["person_clubs", "--tables", small_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "person_clubs")).count() > 0


def test_as_of_setting_moves_the_report_date(spark, small_dir, tmp_path):
    import datetime as dt

    from clubpulse.params import AS_OF_SETTING, REPORT_DATE, report_date
    assert report_date(spark) == REPORT_DATE
    main(["inactive_players", "--tables", small_dir, "--out", str(tmp_path),
          "--as-of", "2025-06-01"])
    try:
        assert report_date(spark) == dt.date(2025, 6, 1)
    finally:
        spark.conf.unset(AS_OF_SETTING)
    assert report_date(spark) == REPORT_DATE
