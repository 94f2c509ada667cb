"""Business rules shared by reports, as column expressions on cleaned establishment rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.cleaning import matches, to_number
from registry_lake.registry import (
    ACTIVE,
    CNPJ,
    COMPANY,
    HEAD_OFFICE,
    HEAD_OFFICE_FLAG,
    MUNICIPALITY,
    STATUS,
)

ACTIVITY_CODE = "[0-9]{7}"


def is_active() -> Column:
    """Check whether the registration is active and in good standing."""
    return F.col(STATUS) == ACTIVE


def is_head_office() -> Column:
    """Check whether the row is flagged as its company's head office."""
    return F.col(HEAD_OFFICE_FLAG) == HEAD_OFFICE


def has_company() -> Column:
    """Check whether the row has a non-empty company id."""
    return F.col(COMPANY) != ""


def has_tax_id() -> Column:
    """Check whether the row has both a company id and an establishment CNPJ."""
    return has_company() & F.col(CNPJ).isNotNull()


def has_email() -> Column:
    """Check whether the email field contains ``@``, to distinguish addresses from placeholders."""
    return F.col("email").contains("@")


def has_postal_code() -> Column:
    """Check whether the postal code has eight digits and is not the all-zero placeholder."""
    return (F.length("cep") == 8) & (F.col("cep") != "00000000")


def has_street_address() -> Column:
    """Check whether the row has the postal code and street number needed to identify a building."""
    return has_postal_code() & F.col("numero").rlike("[0-9]")


def state_code() -> Column:
    """Return the two-letter state code, or null if it is malformed."""
    return F.when(matches(F.col("uf"), "[A-Z]{2}"), F.col("uf"))


def municipality_number() -> Column:
    """Return the municipality code as the numeric join key for the municipalities table."""
    return to_number(F.col(MUNICIPALITY))


def main_activity() -> Column:
    """Return the main activity code, or null if it is malformed."""
    code = F.col("cnae_fiscal_principal")
    return F.when(matches(code, ACTIVITY_CODE), code)


def activity_division() -> Column:
    """Return the two-digit division of the main activity code, or null if the code is malformed."""
    return main_activity().substr(1, 2)


def activity_codes() -> Column:
    """Return the distinct, well-formed main and secondary activity codes."""
    all_codes = F.concat_ws(",", main_activity(), "cnae_fiscal_secundaria")
    code_pattern = rf"(?:\A|,) *+({ACTIVITY_CODE}) *+(?=,|\z)"
    return F.array_distinct(F.regexp_extract_all(all_codes, F.lit(code_pattern)))
