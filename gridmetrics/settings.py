"""Vocabularies and constants shared by the metrics.

These are parameters of the analysis, kept in one place so a study can read
them and a caller can pass different values where a function allows it.
"""

from __future__ import annotations

# Technology groups (entity `category` values).
VRE = ("Solar", "Wind")
CONSTRAINED_RE = ("Hydro", "Bioenergy", "Geothermal")
RE = ("Solar", "Wind", "Hydro", "Bioenergy", "Geothermal", "Marine", "Other")

# Objects that generate.
FLEET = ("generators", "batteries")

# Generator properties kept from hourly results; other objects keep all.
GENERATOR_INTERVAL_PROPERTIES = (
    "Available Capacity",
    "Generation",
    "Installed Capacity",
    "Min Energy Violation",
    "Units",
    "Units Generating",
    "Units Out",
    "Units Started",
    "Forced Outage",
    "Maintenance",
    "Firm Capacity",
)

# Result object (plural, as exported) -> entity index object type (singular).
OBJECT_TYPES = {
    "generators": "generator",
    "batteries": "battery",
    "nodes": "node",
    "regions": "region",
    "lines": "line",
    "reserves": "reserve",
    "purchasers": "purchaser",
    "fuels": "fuel",
    "fuelcontracts": "fuel contract",
}

# Display form of the singular object types, used in coverage reports.
OBJECT_TYPE_LABELS = {
    "generator": "Generator",
    "battery": "Battery",
    "node": "Node",
    "region": "Region",
    "line": "Line",
    "reserve": "Reserve",
    "purchaser": "Purchaser",
    "fuel": "Fuel",
    "fuel contract": "Fuel Contract",
}

# Flexible purchasers: name substring -> load kind (case-sensitive match).
FLEXIBLE_LOAD_KINDS = (("_EV", "EV"), ("_Shift", "DSM"), ("_Elec", "Electrolyser"))

# Reserve types reported by the reserve metrics.
RESERVE_TYPES = ("Spinning", "Regulating")

PREFERRED_PHASE = "ST"
FALLBACK_PHASE = "LT"
OVERALL = "Overall"
TOTAL = "Total"

# Planning margin applied to expansion build decisions.
BUILD_MARGIN = 1.05
# Share of a co-firing plant's output booked to bioenergy.
COFIRING_BIO_RATIO = 0.1
# Network losses added on top of input demand for validation.
DEMAND_LOSS_FACTOR = 1.066
# Number of periods in peak-contribution style reports.
TOP_K = 100
# Fraction of periods used by the ramp contribution report.
RAMP_TOP_FRACTION = 0.1
# Fraction of the duration curve kept by the curve head report.
CURVE_HEAD_FRACTION = 0.01
