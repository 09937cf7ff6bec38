"""Run one job from the command line:

    python -m idlescope inactivity_detection /data/landed --as-of 2026-01-02 \\
        --output /data/results/candidates

or on a cluster: spark-submit --py-files idlescope.zip idlescope/__main__.py <job> <tables>.

Without --output or --table the first rows are shown; an existing --output path is never
replaced, a catalog table given with --table is. Options that a job has no use for are refused.
Spark settings come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from idlescope.plans import action_jobs, decision_jobs, detection_jobs, history_jobs, models, owner_jobs, report_jobs
from idlescope.plans.publish import publish_to_catalog
from idlescope.policy import Policy
from idlescope.streaming import confirmations
from idlescope.streaming import jobs as streaming

JOB_MODULES = (detection_jobs, report_jobs, action_jobs, history_jobs, owner_jobs, decision_jobs, models, streaming, confirmations)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return job
    raise SystemExit(f"unknown job: {name}")


def changed_policy(policy: Policy, changes: dict[str, str]) -> Policy:
    """A policy with settings replaced by those given as text, in the type of the ones they replace."""
    def read(name: str, text: str):
        now = getattr(policy, name, None)
        if now is None:
            raise SystemExit(f"unknown policy setting: {name}")
        return tuple(text.split(",")) if isinstance(now, tuple) else type(now)(text)

    return policy.replace(**{name: read(name, text) for name, text in ((k.replace("-", "_"), v) for k, v in changes.items())})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="idlescope", description="Run one dormancy review job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--inactivity-days", type=int)
    parser.add_argument("--lookback-days", type=int)
    parser.add_argument("--login-actions", nargs="+", metavar="ACTION", help="actions that count as a login")
    parser.add_argument("--provisioning-actions", nargs="+", metavar="ACTION", help="actions that count as onboarding")
    parser.add_argument("--safelist", nargs="+", metavar="EMAIL", help="never plan changes to these, besides the safelist table")
    parser.add_argument("--dry-run", action=argparse.BooleanOptionalAction, help="mark planned changes as not to be applied")
    parser.add_argument("--test-one", action=argparse.BooleanOptionalAction, help="plan a change to one trial account only")
    parser.add_argument("--checked", action=argparse.BooleanOptionalAction, help="publish a roster only if the export is sound")
    parser.add_argument("--schema", help="catalog schema whose tables the job replaces")
    parser.add_argument("--wait-days", type=int, help="days that a planned change may stay unconfirmed")
    parser.add_argument("--complete-until", type=dt.date.fromisoformat, help="last day whose directory exports have all arrived")
    parser.add_argument("--proposed", nargs="+", metavar="SETTING=VALUE", type=lambda text: text.split("=", 1),
                        help="a second policy to compare with, as changes to the first; lists are separated by commas")
    parser.add_argument("--table", help="replace this catalog table (schema.name) with the result")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    job = find_job(args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in params:
            raise SystemExit(f"{args.job} takes no review date")
        kwargs["as_of"] = args.as_of
    settings = ("inactivity_days", "lookback_days", "login_actions", "provisioning_actions")
    changes = {name: getattr(args, name) for name in settings if getattr(args, name) is not None}
    if changes:
        if "policy" not in params:
            raise SystemExit(f"{args.job} takes no policy")
        kwargs["policy"] = Policy().replace(**changes)
    if args.proposed:
        if "proposed" not in params:
            raise SystemExit(f"{args.job} compares no policies")
        kwargs["proposed"] = changed_policy(kwargs.get("policy", Policy()), dict(args.proposed))
    for name in ("safelist", "dry_run", "test_one", "checked", "schema", "wait_days", "complete_until"):
        if getattr(args, name) is not None:
            if name not in params:
                raise SystemExit(f"{args.job} takes no --{name.replace('_', '-')}")
            kwargs[name] = getattr(args, name)

    spark = SparkSession.builder.appName(f"idlescope-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **kwargs)
    if args.table:
        publish_to_catalog(result, args.table)
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
