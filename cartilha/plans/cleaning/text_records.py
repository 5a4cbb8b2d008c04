"""Parse and cast student records that were ingested with all columns as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from cartilha.functions.parsing import (
    drop_zero_fraction,
    parse_digits,
    parse_integer,
    parse_local_decimal,
)
from cartilha.functions.text import clean_text, tidy_name
from cartilha.plans.register import CODE, with_is_known
from cartilha.plans.students import SCORE
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS, TEXT_STUDENTS

LOWEST_CODE, HIGHEST_CODE = 1_000_000, 9_999_999

_INTEGER_COLUMNS = ("id_aluno", "ano", CODE, "in_presenca_lp")


def cast_student_columns(raw_students_df: DataFrame) -> DataFrame:
    """Clean and cast every column. Values that fail to parse become null and are counted in ``bad_fields``.

    No rows are dropped and value ranges are not validated.
    """
    numeric_exprs = {
        name: parse_integer(drop_zero_fraction(name), STUDENTS.types[name])
        for name in _INTEGER_COLUMNS
    }
    numeric_exprs[SCORE] = parse_local_decimal(SCORE)
    string_exprs = {"no_municipio": tidy_name("no_municipio"), "sg_uf": upper("sg_uf")}
    non_null_count = sum(col(name).isNotNull().cast("int") for name in numeric_exprs)
    return (
        raw_students_df.withColumns(
            {name: clean_text(name) for name in [*numeric_exprs, *string_exprs]}
        )
        .withColumns(
            {**numeric_exprs, **string_exprs, "filled_as_text": non_null_count}
        )
        .withColumn("bad_fields", col("filled_as_text") - non_null_count)
        .drop("filled_as_text")
    )


def standardize_codes(df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Replace the string municipality code with ``raw_code``, ``id_municipio`` and ``key_status``.

    The status is ``missing`` if there is no code, ``malformed`` if it does not parse as an unsigned seven-digit
    number, and otherwise ``known`` or ``unknown``, depending on whether it exists in the municipality table.
    """
    numeric_code = col("number")
    parsed_df = (
        df.withColumnRenamed(CODE, "raw_code")
        .withColumn("cleaned", clean_text("raw_code"))
        .withColumn("number", parse_digits(drop_zero_fraction("cleaned")))
        .withColumn(
            CODE, when(numeric_code.between(LOWEST_CODE, HIGHEST_CODE), numeric_code)
        )
    )
    status = (
        when(col("cleaned").isNull(), "missing")
        .when(col(CODE).isNull(), "malformed")
        .when(col("is_known"), "known")
        .otherwise("unknown")
    )
    return with_is_known(parsed_df, municipalities_df).select(
        *df.drop(CODE).columns,
        "raw_code",
        col(CODE).alias("id_municipio"),
        status.alias("key_status"),
    )


def clean_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the all-string student batch, counting the values that fail to parse."""
    return cast_student_columns(TEXT_STUDENTS.read(spark, data_dir))


def standardize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the municipality codes in the all-string batch and validate them against the municipality table."""
    codes_df = TEXT_STUDENTS.read(spark, data_dir).select("src_order", CODE)
    return standardize_codes(codes_df, MUNICIPALITIES.read(spark, data_dir))
