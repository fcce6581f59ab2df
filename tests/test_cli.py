"""The command-line jobs write their tables."""

from __future__ import annotations

import os

from ledgerline.cli import main
from ledgerline.plans import credit_scoring as cs
from ledgerline.plans import entries as en


def test_cli_jobs(spark, sf_dir, work_dir):
    main(["credit-scoring", "--tables", sf_dir, "--output", work_dir, "--cutoff", "2024-03-31"])
    main(["credit-scoring", "--tables", sf_dir, "--output", work_dir, "--cutoff", "2024-03-31"])
    scores = spark.read.schema(cs.SCORES_SCHEMA).parquet(os.path.join(work_dir, "credit_scores"))
    assert scores.count() == cs.credit_risk_scoring(spark, sf_dir).count()
    target = os.path.join(work_dir, "entries")
    main(["table-copy", "--tables", sf_dir, "--output", target, "--day", "20230822", "--replace"])
    main(["table-copy", "--tables", sf_dir, "--output", target, "--day", "20230822", "--replace"])
    assert spark.read.schema(en.ENTRY_SCHEMA).parquet(target).count() == en.day_slice(spark, sf_dir, "20230822").count()
    main(["atm-ingestion", "--tables", sf_dir, "--output", os.path.join(work_dir, "atm")])
    assert os.path.isdir(os.path.join(work_dir, "atm", "audit"))
