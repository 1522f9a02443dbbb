"""Bean dataset definitions: columns, varieties, known label typos and geometric imputation formulas."""

from podsift.layout import Formula, Layout

# The sixteen shape features, mapped to their header names in the source CSV files.
FEATURE_HEADERS = {
    "area": "Area",
    "perimeter": "Perimeter",
    "major_axis_length": "MajorAxisLength",
    "minor_axis_length": "MinorAxisLength",
    "aspect_ratio": "AspectRation",
    "eccentricity": "Eccentricity",
    "convex_area": "ConvexArea",
    "equiv_diameter": "EquivDiameter",
    "extent": "Extent",
    "solidity": "Solidity",
    "roundness": "roundness",
    "compactness": "Compactness",
    "shape_factor_1": "ShapeFactor1",
    "shape_factor_2": "ShapeFactor2",
    "shape_factor_3": "ShapeFactor3",
    "shape_factor_4": "ShapeFactor4",
}
FEATURES = tuple(FEATURE_HEADERS)
LABEL_HEADER = "Class"
CSV_HEADERS = {**FEATURE_HEADERS, "class_label": LABEL_HEADER}
# In files from the grading line, "Class" holds a sieve size and this column holds the variety.
GRADED_LABEL_HEADER = "Variety"

# The order must match the class codes in logged scores, stored results and the saved network.
VARIETIES = ("BARBUNYA", "BOMBAY", "CALI", "DERMASON", "HOROZ", "SEKER", "SIRA")

# Variety names mistyped with digits in place of letters.
LABEL_TYPOS = {
    "B0MBAY": "BOMBAY",
    "D3RMAS0N": "DERMASON",
    "H0R0Z": "HOROZ",
    "S3K3R": "SEKER",
}

BEANS = Layout(
    features=FEATURES,
    respellings=LABEL_TYPOS,
    non_negative=("area",),
    formulas=(
        Formula("solidity", ("area", "convex_area"), "try_divide(area, convex_area)"),
        Formula(
            "perimeter",
            ("area", "roundness"),
            "sqrt(try_divide(4 * pi() * area, roundness))",
        ),
    ),
)
