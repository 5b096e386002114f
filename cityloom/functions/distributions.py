"""Tail probabilities, computed on the executors by the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when


def student_two_sided_p(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic with ``dof`` degrees of freedom."""
    beta_x = dof / (dof + statistic * statistic)
    return when(
        statistic.isNotNull(),
        _call_special_function("Beta", "regularizedBeta", beta_x, dof / 2, lit(0.5)),
    )


def chi_square_upper_p(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value for a chi-square statistic with ``dof`` degrees of freedom."""
    return when(
        statistic.isNotNull(),
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(
        java_class, lit(method), *(value.cast("double") for value in arguments)
    ).cast("double")
