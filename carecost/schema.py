"""Column names and value lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

NPI = "Rndrng_NPI"
NAME = "Rndrng_Prvdr_Last_Org_Name"
STREET = "Rndrng_Prvdr_St1"
CITY = "Rndrng_Prvdr_City"
STATE = "Rndrng_Prvdr_State_Abrvtn"
ZIP = "Rndrng_Prvdr_Zip5"
CODE = "HCPCS_Cd"
CODE_DESC = "HCPCS_Desc"
BENES = "Tot_Benes"
SERVICES = "Tot_Srvcs"
CHARGE = "Avg_Sbmtd_Chrg"
ALLOWED = "Avg_Mdcr_Alowd_Amt"
PAYMENT = "Avg_Mdcr_Pymt_Amt"
PATIENT = "Estimated_Average_Payment"
SRC_LINE = "src_line"
DESCRIPTION = "HCPCS_Description"

# The thirteen columns the load reads from the yearly extract, with their types.
LOADED_TYPES: dict[str, T.DataType] = {
    NPI: T.LongType(),
    NAME: T.StringType(),
    STREET: T.StringType(),
    CITY: T.StringType(),
    STATE: T.StringType(),
    ZIP: T.StringType(),
    CODE: T.StringType(),
    CODE_DESC: T.StringType(),
    BENES: T.LongType(),
    SERVICES: T.DoubleType(),
    CHARGE: T.DoubleType(),
    ALLOWED: T.DoubleType(),
    PAYMENT: T.DoubleType(),
}
LOADED_COLUMNS: list[str] = list(LOADED_TYPES)

# The averaged amounts, in output order.
AMOUNTS: list[str] = [CHARGE, ALLOWED, PAYMENT, PATIENT]

# Text values that pandas' CSV reader turns into missing values by default. The loader's
# null filter depends on them, so they are matched exactly, case-sensitive, untrimmed.
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# ZIP values the loader treats as placeholders, compared after stripping and before padding.
PLACEHOLDER_ZIPS: tuple[str, ...] = ("99999", "000000")

# The columns of the service extract and of price requests, as their files declare them.
SERVICES_SCHEMA = (
    "Rndrng_NPI long, Rndrng_Prvdr_Last_Org_Name string, Rndrng_Prvdr_First_Name string, "
    "Rndrng_Prvdr_Crdntls string, Rndrng_Prvdr_Ent_Cd string, Rndrng_Prvdr_St1 string, "
    "Rndrng_Prvdr_St2 string, Rndrng_Prvdr_City string, Rndrng_Prvdr_State_Abrvtn string, "
    "Rndrng_Prvdr_Zip5 string, Rndrng_Prvdr_Type string, Place_Of_Srvc string, HCPCS_Cd string, "
    "HCPCS_Desc string, HCPCS_Drug_Ind string, Tot_Benes long, Tot_Srvcs double, "
    "Tot_Bene_Day_Srvcs long, Avg_Sbmtd_Chrg double, Avg_Mdcr_Alowd_Amt double, "
    "Avg_Mdcr_Pymt_Amt double, Avg_Mdcr_Stdzd_Amt double, src_line long"
)
REQUESTS_SCHEMA = "request_id long, zip string, code string, requested_at timestamp, received_at timestamp"

# Output columns of the street and code price table, in order.
PRICE_STATS_COLUMNS: list[str] = [
    STREET, CODE, CHARGE, ALLOWED, PAYMENT, PATIENT, "provider_count", ZIP, CITY, STATE, NAME,
]

TYPED_SERVICE_COLUMNS: list[str] = [SRC_LINE, *LOADED_COLUMNS, PATIENT]
