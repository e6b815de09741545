"""Per-zone linear regression of daily trip demand on weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative floating-point tolerances for detecting constant columns and collinear features.
SPREAD_TOLERANCE = 1e-12
INDEPENDENCE_TOLERANCE = 1e-12


def zone_weather_demand_fit(daily_mart: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress each zone's daily trips on mean temperature (Fahrenheit) and precipitation (inches).

    All zones are fitted in one aggregation: with two features, the least-squares coefficients have
    a closed form in terms of the covariances. Coefficients are null for zones with fewer than
    ``min_days`` days, or with constant or collinear features.
    """
    trips, temp, precip = map(F.col, ("trip_count", "avg_temp_f", "total_precip_in"))
    samples_df = daily_mart.filter(F.isnotnull("zone_id") & temp.isNotNull())

    temp_variance = F.var_pop(temp)
    precip_variance = F.var_pop(precip)
    cov_temp_precip = F.covar_pop(temp, precip)
    cov_trips_temp = F.covar_pop(trips, temp)
    cov_trips_precip = F.covar_pop(trips, precip)
    determinant = temp_variance * precip_variance - cov_temp_precip * cov_temp_precip
    is_solvable = (
        (F.count("*") >= min_days)
        & _has_variance(temp)
        & _has_variance(precip)
        & (determinant > INDEPENDENCE_TOLERANCE * temp_variance * precip_variance)
    )

    def slope(numerator: Column) -> Column:
        return F.when(
            is_solvable,
            F.when(_has_variance(trips), numerator / determinant).otherwise(0.0),
        )

    temp_coef = slope(
        cov_trips_temp * precip_variance - cov_trips_precip * cov_temp_precip
    )
    precip_coef = slope(
        cov_trips_precip * temp_variance - cov_trips_temp * cov_temp_precip
    )
    return samples_df.groupBy("zone_id").agg(
        F.count("*").alias("day_count"),
        (F.avg(trips) - temp_coef * F.avg(temp) - precip_coef * F.avg(precip)).alias(
            "intercept"
        ),
        temp_coef.alias("per_degree_f"),
        precip_coef.alias("per_inch"),
    )


def _has_variance(value: Column) -> Column:
    return F.max(value) - F.min(value) > SPREAD_TOLERANCE * F.abs(F.max(value))
