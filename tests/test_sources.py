"""Parsing delivered audit lines, and the publishing sinks."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from idlescope.__main__ import find_job, main
from idlescope.plans.publish import publish_to_catalog


def _line(**fields):
    record = {
        "version": "2.0", "auditLevel": "ACCOUNT_LEVEL", "eventId": "ev-1", "timestamp": 1735725600000,
        "date": "2025-01-01", "workspaceId": 0, "serviceName": "accounts", "actionName": "samlLogin",
        "userIdentity": {"email": "Someone@Example.com"}, "requestParams": {"user": "Someone@Example.com"},
        "response": {"statusCode": 200},
    }
    record.update(fields)
    return json.dumps({k: v for k, v in record.items() if v is not ...})


def test_catalog_sink_replaces(spark):
    publish_to_catalog(spark.createDataFrame([(1,)], "x INT"), "idlescope_test.sink")
    stored = publish_to_catalog(spark.createDataFrame([(2,), (3,)], "x INT"), "idlescope_test.sink")
    assert sorted(r["x"] for r in stored.collect()) == [2, 3]


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    assert find_job("inactivity_detection").__name__ == "inactivity_detection"
    out = tmp_path / "result"
    assert main(["run_counts", sf0001, "--as-of", "2026-01-02", "--output", str(out)]) == 0
    row = spark.read.parquet(str(out)).first()
    assert row["active_users"] > 0


def test_landed_page_files_and_json_export(spark, tmp_path):
    from idlescope.operators import roster
    from idlescope.sources.landed import directory_export, landed_pages

    # Made-up landed responses: two pages, one throttled body, one empty last page.
    pages = {
        "p1.json": {"Resources": [{"id": "1", "userName": "A@x.com", "active": True}, {"id": "2", "userName": "b@x.com"}]},
        "p2.json": {"Resources": [{"id": "3", "userName": "c@x.com", "active": False}]},
        "p3.json": {"status": "429", "detail": "Too many requests"},
        "p4.json": {"Resources": []},
    }
    folder = tmp_path / "pages"
    folder.mkdir()
    for name, body in pages.items():
        (folder / name).write_text(json.dumps(body, indent=2))
    landed = landed_pages(spark, str(folder))
    assert sorted(tuple(r) for r in roster.roster_from_scim_pages(landed).collect()) == [("a@x.com", "1"), ("b@x.com", "2")]
    problems = sorted(r["problem"] for r in roster.page_problems(landed).collect())
    assert problems == ["empty_list", "no_user_list"]

    export = tmp_path / "export.json"
    export.write_text('{"id": "1", "userName": "A@x.com", "active": true}\n{"id": "2", "userName": "b@x.com", "active": null}\n')
    users = directory_export(spark, str(export), "json")
    assert [tuple(r) for r in roster.active_roster(users).collect()] == [("a@x.com", "1")]


def test_command_line_options(spark, sf0001, tmp_path):
    def run(*options):
        out = str(tmp_path / f"out{len(list(tmp_path.iterdir()))}")
        main([options[0], sf0001, *options[1:], "--output", out])
        return spark.read.parquet(out)

    every = run("deactivation_targets", "--inactivity-days", "0", "--lookback-days", "1")
    email = every.first()["email"]
    assert run("deactivation_targets", "--inactivity-days", "0", "--lookback-days", "1", "--safelist", email.upper()).where(F.col("email") == email).count() == 0
    assert run("last_login", "--login-actions", "noSuchAction").count() == 0
    assert run("first_provisioning", "--provisioning-actions", "noSuchAction").count() == 0
    assert run("dormancy_run", "--no-test-one", "--no-dry-run").first()["planned_changes"] > 1
    main(["audit_floor", sf0001, "--table", "idlescope_cli.floor"])
    assert spark.table("idlescope_cli.floor").count() == 1
    with pytest.raises(SystemExit, match="takes no --dry-run"):
        main(["audit_floor", sf0001, "--dry-run"])
