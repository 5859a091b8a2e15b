"""Declared schemas of the house and digit tables.

Columns bind by position, so a file whose header is renamed, shortened or in
another case still reads into these names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 81 fields of a labeled house sale, in file order, as Spark DDL.
HOUSE_SALES_DDL = (
    "Id BIGINT, MSSubClass STRING, MSZoning STRING, LotFrontage FLOAT, LotArea FLOAT, "
    "Street STRING, Alley STRING, LotShape STRING, LandContour STRING, Utilities STRING, "
    "LotConfig STRING, LandSlope STRING, Neighborhood STRING, Condition1 STRING, "
    "Condition2 STRING, BldgType STRING, HouseStyle STRING, OverallQual INT, OverallCond INT, "
    "YearBuilt INT, YearRemodAdd INT, RoofStyle STRING, RoofMatl STRING, Exterior1st STRING, "
    "Exterior2nd STRING, MasVnrType STRING, MasVnrArea FLOAT, ExterQual STRING, "
    "ExterCond STRING, Foundation STRING, BsmtQual STRING, BsmtCond STRING, "
    "BsmtExposure STRING, BsmtFinType1 STRING, BsmtFinSF1 FLOAT, BsmtFinType2 STRING, "
    "BsmtFinSF2 FLOAT, BsmtUnfSF FLOAT, TotalBsmtSF FLOAT, Heating STRING, HeatingQC STRING, "
    "CentralAir STRING, Electrical STRING, FirstFlrSF FLOAT, SecondFlrSF FLOAT, "
    "LowQualFinSF FLOAT, GrLivArea FLOAT, BsmtFullBath INT, BsmtHalfBath INT, FullBath INT, "
    "HalfBath INT, BedroomAbvGr INT, KitchenAbvGr INT, KitchenQual STRING, TotRmsAbvGrd INT, "
    "Functional STRING, Fireplaces INT, FireplaceQu STRING, GarageType STRING, "
    "GarageYrBlt INT, GarageFinish STRING, GarageCars INT, GarageArea FLOAT, "
    "GarageQual STRING, GarageCond STRING, PavedDrive STRING, WoodDeckSF FLOAT, "
    "OpenPorchSF FLOAT, EnclosedPorch FLOAT, ThreeSsnPorch FLOAT, ScreenPorch FLOAT, "
    "PoolArea FLOAT, PoolQC STRING, Fence STRING, MiscFeature STRING, MiscVal FLOAT, "
    "MoSold INT, YrSold INT, SaleType STRING, SaleCondition STRING, SalePrice DOUBLE"
)

HOUSE_LABEL = "SalePrice"
HOUSE_KEY = "Id"

DIGIT_LABEL = "label"
DIGIT_KEY = "ImageId"
NUM_PIXELS = 28 * 28


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
}


def house_sales_schema() -> T.StructType:
    """Schema of labeled sales: the 81 fields with the SalePrice label last.

    Built without a Spark session, so it can be used at import time.
    """
    fields = []
    for column in HOUSE_SALES_DDL.split(", "):
        name, type_name = column.rsplit(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


def house_listings_schema() -> T.StructType:
    """Schema of homes to price: the sales schema without its label."""
    return T.StructType([f for f in house_sales_schema().fields if f.name != HOUSE_LABEL])


def pixel_columns(n: int = NUM_PIXELS) -> list[str]:
    """pixel0 ... pixel<n-1> in numeric order, so pixel10 follows pixel9."""
    return [f"pixel{i}" for i in range(n)]


def digit_images_schema() -> T.StructType:
    """Labeled images: a double label, then one int column per pixel."""
    fields = [T.StructField(DIGIT_LABEL, T.DoubleType())]
    fields += [T.StructField(p, T.IntegerType()) for p in pixel_columns()]
    return T.StructType(fields)


def digit_queries_schema() -> T.StructType:
    """Images to classify: a bigint ImageId, then the pixels."""
    fields = [T.StructField(DIGIT_KEY, T.LongType())]
    fields += [T.StructField(p, T.IntegerType()) for p in pixel_columns()]
    return T.StructType(fields)
