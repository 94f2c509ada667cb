"""Infer the municipality from the postal code when the municipality code is invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import IMPORTED_AT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import has_postal_code, municipality_number
from registry_lake.operators.nearest import find_nearest_numbers
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, MUNICIPALITY
from registry_lake.sources.scratch import materialize


def suggest_municipalities(
    establishments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Suggest a municipality for each gold row whose municipality code has no match.

    The suggestion is the most frequent municipality at the nearest postal code, among rows with a
    known municipality. Ties are broken by the lower municipality code and the lower postal code.
    The suggestion is null if the row has no valid postal code or there are no reference rows.
    """
    output_columns = [*ESTABLISHMENTS.key, IMPORTED_AT, MUNICIPALITY, "cep"]
    postal_code = F.when(has_postal_code(), F.col("cep").cast("bigint")).alias("number")
    df = materialize(
        establishments.select(
            *output_columns, postal_code, municipality_number().alias("city")
        )
    )
    name_lookup = materialize(
        municipalities.select(F.col(MUNICIPALITY).alias("city"), "txtmunicipio")
    )
    orphans = materialize(df.join(name_lookup, "city", "anti"))
    postal_code_lookup = materialize(
        df.filter("number IS NOT NULL")
        .groupBy("number", "city")
        .count()
        .join(name_lookup, "city")
        .groupBy("number")
        .agg(
            F.min(F.struct(-F.col("count"), "city", "count", "txtmunicipio")).alias(
                "winner"
            )
        )
    )
    matches = materialize(
        find_nearest_numbers(orphans, postal_code_lookup, range_width=10_000).join(
            postal_code_lookup.withColumnRenamed("number", "nearest"), "nearest"
        )
    )
    return orphans.join(matches, "number", "left").select(
        *output_columns,
        F.lpad(F.col("nearest").cast("string"), 8, "0").alias("matched_cep"),
        F.col("winner.city").alias("suggested_id"),
        F.col("winner.count").alias("n_votes"),
        F.col("winner.txtmunicipio").alias("suggested_name"),
        F.abs(F.col("nearest") - F.col("number")).alias("cep_distance"),
    )


def municipality_from_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a municipality for establishments excluded from reports by an invalid code."""
    dataset = Dataset(spark, data_dir)
    return suggest_municipalities(dataset.gold(), dataset.gold(MUNICIPALITIES))
