"""Statistical functions that Spark lacks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.arrays import complex_literal
from marketlens.functions.columns import ColumnOrName, as_column

# Numerator and denominator coefficients, highest power first, of the three rational
# approximations in Wichura (1988), "Algorithm AS 241: the percentage points of the normal
# distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.575583588128,
        67265.770927008701,
        45921.953931549871,
        13731.693765509461,
        1971.5909503065514,
        133.14166789178438,
        3.3871328727963666,
    ),
    (
        5226.4952788528546,
        28729.085735721943,
        39307.895800092711,
        21213.794301586596,
        5394.1960214247511,
        687.18700749205791,
        42.313330701600911,
        1.0,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        7.7454501427834141e-4,
        2.2723844989269185e-2,
        0.24178072517745061,
        1.2704582524523684,
        3.6478483247632046,
        5.7694972214606914,
        4.6303378461565453,
        1.4234371107496836,
    ),
    (
        1.0507500716444168e-9,
        5.4759380849953449e-4,
        1.5198666563616457e-2,
        0.14810397642748007,
        0.68976733498510000,
        1.6763848301838038,
        2.0531916266377588,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        1.2426609473880784e-3,
        2.6532189526576123e-2,
        0.29656057182850489,
        1.7848265399172913,
        5.4637849111641144,
        6.6579046435011038,
    ),
    (
        2.0442631033899398e-15,
        1.4215117583164459e-7,
        1.8463183175100547e-5,
        7.8686913114561326e-4,
        1.4875361290850615e-2,
        0.13692988092273581,
        0.59983220655588794,
        1.0,
    ),
)


def _evaluate_rational(coefficients: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        F.aggregate(
            complex_literal(polynomial, "array<double>"),
            F.lit(0.0),
            lambda acc, c: acc * x + c,
        )
        for polynomial in coefficients
    )
    return numerator / denominator


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile (inverse CDF), which is infinite at 0 and 1."""
    probability = as_column(probability)
    offset = probability - 0.5
    tail_distance = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    return (
        F.when(probability <= 0, float("-inf"))
        .when(probability >= 1, float("inf"))
        .when(
            F.abs(offset) <= 0.425,
            offset
            * _evaluate_rational(_CENTRAL_COEFFICIENTS, 0.180625 - offset * offset),
        )
        .when(
            tail_distance <= 5,
            F.signum(offset)
            * _evaluate_rational(_NEAR_TAIL_COEFFICIENTS, tail_distance - 1.6),
        )
        .otherwise(
            F.signum(offset)
            * _evaluate_rational(_FAR_TAIL_COEFFICIENTS, tail_distance - 5)
        )
    )
