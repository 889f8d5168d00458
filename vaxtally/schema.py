"""Schemas of the tables in a data directory, and the labels that the reports filter on.

Each record holds the counts for one vaccination session, not one person. All columns are nullable.
"""

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

RECORD_SCHEMA = StructType(
    [
        StructField("administration_date", DateType()),
        StructField("supplier", StringType()),
        StructField("region", StringType()),
        StructField("age_range", StringType()),
        StructField("males", IntegerType()),
        StructField("females", IntegerType()),
        StructField("first_dose", IntegerType()),
        StructField("second_dose", IntegerType()),
        StructField("previous_infection", IntegerType()),
        StructField("additional_booster_dose", IntegerType()),
        StructField("istat_regional_code", IntegerType()),
        StructField("region_name", StringType()),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
DOSE_COLUMNS = (
    "first_dose",
    "second_dose",
    "previous_infection",
    "additional_booster_dose",
)
COUNT_COLUMNS = ("males", "females", *DOSE_COLUMNS)

_RECORD_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)
TABLE_SCHEMAS = {
    "vaccinations": f"record_id bigint, {_RECORD_DDL}, site_id bigint, reported_at timestamp_ltz",
    "vaccination_revisions": (
        "revision_id bigint, record_id bigint, revised_at timestamp_ltz, change_type string, "
        f"{_RECORD_DDL}, site_id bigint"
    ),
    "vaccination_files": (
        "file_id bigint, file_name string, received_at timestamp_ltz, content string"
    ),
    "sites": (
        "site_id bigint, site_name string, site_type string, region string, "
        "opened_on date, closed_on date, successor_id bigint"
    ),
    "population": (
        "district_id bigint, age_range string, region string, site_id bigint, residents int"
    ),
    "region_register": "region string, istat_regional_code int, region_name string",
}

# Age labels: all ten bands, then the subsets used by the zone, peak dose and supplier reports.
# ADULT_AGES excludes 70-79; AGES_30_TO_89 includes it.
AGE_BANDS = (
    "0-12",
    "12-19",
    "20-29",
    "30-39",
    "40-49",
    "50-59",
    "60-69",
    "70-79",
    "80-89",
    "90+",
)
YOUNG_AGES = ("12-19", "20-29")
YOUNGEST_AND_OLDEST = ("0-12", "90+")
ADULT_AGES = ("30-39", "40-49", "50-59", "60-69", "80-89")
AGES_30_TO_89 = ("30-39", "40-49", "50-59", "60-69", "70-79", "80-89")

# Region names by geographic zone. Unlisted names fall back to DEFAULT_ZONE.
ZONES = {
    "North": (
        "Valle d'Aosta",
        "Liguria",
        "Lombardia",
        "Piemonte",
        "Trentino-Alto Adige",
        "Veneto",
        "Friuli-Venezia Giulia",
        "Emilia-Romagna",
        "Toscana",
    ),
    "South": (
        "Umbria",
        "Marche",
        "Lazio",
        "Abruzzo",
        "Molise",
        "Campania",
        "Puglia",
        "Basilicata",
        "Calabria",
    ),
    "Islands": ("Sicilia", "Sardegna"),
}
DEFAULT_ZONE = "Autonomous Provinces"
