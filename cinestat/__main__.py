"""Run one query and write its result as Parquet.

    python -m cinestat popularity.q4_most_popular --data /data/films --out /data/out/popular \
        --param after=2000 --param genre=Drama

The query is named ``module.function`` under ``cinestat.plans`` (or ``streaming.ratings.<fn>``);
parameters are passed as ``name=value`` and converted to the type of the function's default.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, function_name = name.rpartition(".")
    package = "cinestat." + (module_name if module_name.startswith("streaming") else f"plans.{module_name}")
    function = getattr(importlib.import_module(package), function_name)
    params = list(inspect.signature(function).parameters)
    if params[:2] != ["spark", "data_dir"]:
        raise SystemExit(f"{name} is not a query of (spark, data_dir)")
    return function


def parse_params(function, pairs: list[str]) -> dict:
    signature = inspect.signature(function)
    values = {}
    for pair in pairs:
        key, _, text = pair.partition("=")
        if key not in signature.parameters:
            raise SystemExit(f"unknown parameter {key!r}")
        default = signature.parameters[key].default
        values[key] = type(default)(text) if default not in (None, inspect.Parameter.empty) else text
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinestat", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function, e.g. ratings.movie_rating_stats")
    parser.add_argument("--data", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the result table")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)
    function = resolve(args.query)
    spark = SparkSession.builder.appName(f"cinestat {args.query}").getOrCreate()
    result = function(spark, args.data, **parse_params(function, args.param))
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
