"""Input table schemas and the key columns shared across the library."""

PAGES = "code string, page int, status int, body string, run_at timestamp, fetched_at timestamp"

RAW_DATA = (
    "row_hash string, indicator struct<id: string, value: string>, country struct<value: string>, "
    "countryiso3code string, date string, value double, obs_status string, inserted_at timestamp"
)

# The loader also stores each record's JSON text, so that fields without a column are not lost.
RAW_LOG = f"{RAW_DATA}, payload string"

LOOKUP = "indicator_code string, categorie string"

REGISTER = (
    "countryiso3code string, country_name string, region string, income_level string, "
    "parent_code string, replaced_by string"
)

FETCH_KEY = ("run_at", "code")
PAGE_KEY = (*FETCH_KEY, "page")

OBSERVATION_KEY = ("pays_code", "annee", "indicateur_code")
SERIES_KEY = ("pays_code", "indicateur_code")
COUNTRY_YEAR_KEY = ("pays_code", "annee")
FACT_KEY = ("pays_id", "annee_id", "indicateur_id")
