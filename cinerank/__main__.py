"""Command line for the whole jobs: ``python -m cinerank <job> [options]``."""

from __future__ import annotations

import argparse
import json

from cinerank.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinerank")
    sub = p.add_subparsers(dest="job", required=True)

    c = sub.add_parser("catalog", help="clean the four raw exports into stored tables")
    for name in ("links", "movies", "ratings", "tags"):
        c.add_argument(f"--{name}-lines", required=True)
        c.add_argument(f"--{name}-out", required=True)
    c.add_argument("--rejects", required=True)

    i = sub.add_parser("ingest", help="load and store one raw export")
    i.add_argument("--source", required=True, choices=("links", "movies", "ratings", "tags"))
    for name in ("lines", "out", "rejects"):
        i.add_argument(f"--{name}", required=True)

    b = sub.add_parser("bootstrap", help="from the four raw exports to tables, model and lists, so that serving can start")
    for name in ("links", "movies", "ratings", "tags"):
        b.add_argument(f"--{name}-lines", required=True)
    b.add_argument("--tables", required=True, help="put before every table name: 'shop.' or '/data/shop/'")
    b.add_argument("--model", required=True)

    s = sub.add_parser("split", help="store the oldest 60%% of ratings as train, the newest 40%% as test")
    s.add_argument("--ratings", required=True)
    s.add_argument("--train", required=True)
    s.add_argument("--test", required=True)
    s.add_argument("--fraction", type=float, default=0.6)

    pop = sub.add_parser("popular", help="store the most-rated training movies with titles")
    pop.add_argument("--train", required=True)
    pop.add_argument("--movies", required=True)
    pop.add_argument("--out", required=True)
    pop.add_argument("--k", type=int, default=5)

    f = sub.add_parser("fit", help="fit the served model, save it and report its test error")
    f.add_argument("--train", required=True)
    f.add_argument("--test", required=True)
    f.add_argument("--model", required=True)

    t = sub.add_parser("tune", help="fit the 24-point grid, store trials, save the best model")
    t.add_argument("--train", required=True)
    t.add_argument("--test", required=True)
    t.add_argument("--trials", required=True)
    t.add_argument("--model", required=True)

    e = sub.add_parser("export", help="replace a relational table with every user's list")
    e.add_argument("--train", required=True)
    e.add_argument("--model", required=True)
    e.add_argument("--url", required=True)
    e.add_argument("--table", required=True)
    e.add_argument("--properties", default="{}", help="JSON object of JDBC properties")

    mg = sub.add_parser("merge", help="upsert a weekly rating drop into the ratings table")
    mg.add_argument("--ratings", required=True)
    mg.add_argument("--drop", required=True)
    mg.add_argument("--out", required=True)
    mg.add_argument("--rejects", required=True)
    mg.add_argument("--table", default=None, help="catalog table to point at the new version")

    r = sub.add_parser("refresh", help="merge a rating drop, re-split, refit and re-export")
    r.add_argument("--ratings", required=True)
    r.add_argument("--drop", required=True)
    r.add_argument("--out", required=True)

    pub = sub.add_parser("publish", help="send the test ratings to the rating topic")
    pub.add_argument("--test", required=True)
    pub.add_argument("--topic", required=True)
    pub.add_argument("--bootstrap", required=True)

    fo = sub.add_parser("fold-in", help="store lists for users whom the saved model does not know")
    for name in ("messages", "model", "lists"):
        fo.add_argument(f"--{name}", required=True)

    sv = sub.add_parser("serve", help="answer rating messages until stopped")
    sv.add_argument("--topic", required=True)
    sv.add_argument("--bootstrap", required=True)
    for name in ("model", "popular", "movies", "answers", "dead-letter", "checkpoint"):
        sv.add_argument(f"--{name}", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"cinerank-{args.job}")
    from cinerank.plans import ingest_jobs, model_jobs, split_jobs, stream_jobs

    if args.job == "catalog":
        names = ("links", "movies", "ratings", "tags")
        ingest_jobs.run_catalog_job(spark, {n: getattr(args, f"{n}_lines") for n in names},
                                    {n: getattr(args, f"{n}_out") for n in names}, args.rejects).show()
    elif args.job == "ingest":
        ingest_jobs.run_ingest_job(spark, args.source, args.lines, args.out, args.rejects).groupBy().count().show()
    elif args.job == "bootstrap":
        from cinerank.plans.bootstrap_jobs import run_bootstrap_job
        run_bootstrap_job(spark, {n: getattr(args, f"{n}_lines") for n in ("links", "movies", "ratings", "tags")},
                          args.tables, args.model).show()
    elif args.job == "split":
        print(split_jobs.run_split_job(spark, args.ratings, args.train, args.test, args.fraction))
    elif args.job == "popular":
        split_jobs.run_popular_job(spark, args.train, args.movies, args.out, args.k).orderBy("rank").show()
    elif args.job == "fit":
        model_jobs.run_fit_job(spark, args.train, args.test, args.model).show()
    elif args.job == "tune":
        model_jobs.run_tuning_job(spark, args.train, args.test, args.trials, args.model).show(30)
    elif args.job == "export":
        model_jobs.run_export_job(spark, args.train, args.model, args.url, args.table,
                                  json.loads(args.properties)).groupBy().count().show()
    elif args.job == "merge":
        from cinerank.plans import report_jobs
        report_jobs.run_merge_drop_job(spark, args.ratings, args.drop, args.out, args.rejects,
                                       args.table).groupBy("source").count().show()
    elif args.job == "refresh":
        model_jobs.run_refresh_job(spark, args.ratings, args.drop, args.out).groupBy().count().show()
    elif args.job == "publish":
        stream_jobs.run_publish_job(spark, args.test, args.topic,
                                    options={"kafka.bootstrap.servers": args.bootstrap})
    elif args.job == "fold-in":
        model_jobs.run_fold_in_job(spark, args.messages, args.model, args.lists).groupBy().count().show()
    elif args.job == "serve":
        from cinerank.streaming import jobs
        from cinerank.streaming.source import read_rating_stream
        stream = read_rating_stream(spark, "kafka", args.topic, {"kafka.bootstrap.servers": args.bootstrap})
        query = jobs.start_serving(stream, args.model, args.popular, args.movies, args.answers,
                                   args.dead_letter, args.checkpoint)
        query.awaitTermination()


if __name__ == "__main__":
    main()
