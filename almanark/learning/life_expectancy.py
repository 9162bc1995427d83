"""Linear regression of life expectancy on income, electricity access and health spending."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from almanark.learning.linear import LinearModel, fit_least_squares
from almanark.models.features import INCOME, LOG_INCOME, with_log_income
from almanark.schemas import COUNTRY_YEAR_KEY

TARGET = "Esperance_vie"
INPUTS = (INCOME, "Acces_electricite", "part_sante_pib", TARGET)

_PREDICTORS = (LOG_INCOME, "Acces_electricite", "part_sante_pib")


def fit(features: DataFrame) -> LinearModel:
    """Fit ordinary least squares on all complete rows, without removing outliers."""
    return fit_least_squares(with_log_income(features), _PREDICTORS, TARGET)


def predict(features: DataFrame, model: LinearModel) -> DataFrame:
    """Predict life expectancy for rows with no missing predictors; predictions are null if the fit is not unique."""
    prediction = model.prediction() if model.determined else lit(None).cast("double")
    complete_rows = with_log_income(features).dropna(subset=model.predictors)
    return complete_rows.select(
        *COUNTRY_YEAR_KEY, TARGET, prediction.alias("prediction")
    )
