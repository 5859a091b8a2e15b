"""Settings of the house-price workflow.

Which text marks a missing category and what replaces it, which figures
default to 0, how the total area is formed, which column is dropped, the
outlier bounds and the elastic-net settings.
"""

from __future__ import annotations

from tablelearn.sources.schemas import house_sales_schema

# Text "NA" marks a missing value in these six columns; it becomes the most
# common level (in the other text columns "NA" is a real level, such as "none").
SENTINEL = "NA"
SENTINEL_LEVELS = {
    "MSZoning": "RL",
    "Electrical": "SBrkr",
    "KitchenQual": "TA",
    "SaleType": "WD",
    "Exterior1st": "VinylSd",
    "Exterior2nd": "VinylSd",
}

# Garage, basement and veneer figures whose null means "none", so 0.
ZERO_FILL = [
    "GarageYrBlt", "GarageArea", "GarageCars", "BsmtFinSF1", "BsmtFinSF2",
    "BsmtUnfSF", "TotalBsmtSF", "BsmtFullBath", "BsmtHalfBath", "MasVnrArea",
]

# Total floor area: basement plus first and second floor.
TOTAL_AREA_TERMS = ["TotalBsmtSF", "FirstFlrSF", "SecondFlrSF"]
TOTAL_AREA = "TotalSF"

# Always the same value, so it carries no information.
DROPPED = ["Utilities"]

# Lot frontage is filled with its neighborhood's mean.
FRONTAGE = "LotFrontage"
NEIGHBORHOOD = "Neighborhood"

# Sales with a living area above 4000 sq ft and a price below $300,000 are
# dropped from training.
OUTLIER_AREA = "GrLivArea"
OUTLIER_MAX_AREA = 4000.0
OUTLIER_MIN_PRICE = 300000.0

# Elastic-net linear regression on the raw price.
ELASTIC_NET = {
    "maxIter": 5,
    "regParam": 0.8,
    "elasticNetParam": 0.2,
    "fitIntercept": True,
    "standardization": True,
    "tol": 1e-6,
}

ID = "Id"
LABEL = "SalePrice"


def sales_text_columns() -> list[str]:
    """The text columns of a labeled sale, in file order (44)."""
    return [f.name for f in house_sales_schema().fields if f.dataType.simpleString() == "string"]


def sales_category_columns() -> list[str]:
    """Category features after cleaning: text columns minus the dropped ones (43)."""
    return [c for c in sales_text_columns() if c not in DROPPED]


def sales_numeric_columns() -> list[str]:
    """Numeric features after cleaning: float columns except the widened
    frontage, then the total area (19)."""
    floats = [f.name for f in house_sales_schema().fields
              if f.dataType.simpleString() == "float" and f.name != FRONTAGE]
    return floats + [TOTAL_AREA]
