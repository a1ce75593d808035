"""Result writers. Each overwrites the output of earlier runs at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.expressions import text
from payrisk.sources.scratch import materialize, table_writer


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it."""
    table_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    table_writer(df).option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_column
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_ranked_csv(ranked_accounts: DataFrame, path: str) -> None:
    """Write the highest-risk accounts to a directory with a single CSV file, sorted by rank."""
    ranked_accounts.repartition(1).sortWithinPartitions("risk_rank").write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a small report to a directory with a single JSON file."""
    report.repartition(1).write.json(path, mode="overwrite", ignoreNullFields=False)


def write_case_files(cases: DataFrame, path: str) -> DataFrame:
    """Write all case files as UTF-8 text in a table sorted by ``file_name``.

    One file per alert would cause a small-files problem at scale. Sorting lets
    :func:`read_case_file` use min/max statistics to read only the matching row group.
    """
    return write_table(materialize(cases, "cases").orderBy("file_name"), path)


def read_case_file(spark: SparkSession, path: str, file_name: str) -> str:
    """Return the Markdown for ``file_name``, concatenating cases of accounts that share it."""
    matching_cases = spark.read.parquet(path).where(f"file_name = {text(file_name)}")
    documents = sorted(case.markdown for case in matching_cases.collect())
    if not documents:
        raise FileNotFoundError(f"{path} holds no case file {file_name}")
    return "\n".join(documents)


def unpack_case_files(cases: DataFrame, path: str) -> None:
    """Export each case as a UTF-8 text file in its own ``file_name=<name>`` partition."""
    (
        cases.select("file_name", "markdown")
        .repartition("file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("file_name")
        .text(path)
    )


def write_alerts_by_bank(alerts: DataFrame, path: str) -> None:
    """Write alerts partitioned by ``bank_id`` and sorted by ``bank_rank`` within each bank."""
    sorted_alerts = materialize(alerts, "bank-alerts").orderBy("bank_id", "bank_rank")
    sorted_alerts.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "bank_id"
    )
