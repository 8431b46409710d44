"""Business rules of the lot: hold codes, small vehicle types and the category table.

These values define the classification and must stay exactly as written.
"""

# Exact pickup codes (case and white space matter) that mark a police hold.
HOLD_CODES = ("111B", "111M", "111N", "111P", "111S", "200P")

# Property types counted apart as small vehicles: dirt bikes, scooters and ATVs.
SMALL_TYPES = ("DB", "SCOT", "ATV")

# Numeric base code -> category, in report order. 1111 is not a real code: it stands for
# the hold codes above. 1000 (nocode) is also the fallback for anything unknown.
CATEGORY_CODES = (
    (111, "police_action"),
    (1111, "police_hold"),
    (112, "accident"),
    (113, "abandoned"),
    (125, "scofflaw"),
    (140, "impound"),
    (200, "stolen_recovered"),
    (300, "commercial_vehicle_restriction"),
    (1000, "nocode"),
)

CATEGORIES = tuple(name for _, name in CATEGORY_CODES)
HOLD_CATEGORY = "police_hold"
FALLBACK_CATEGORY = "nocode"

# Suffix of the roster bucket that holds small vehicles of a category.
SMALL_SUFFIX = "_db"

# Roster buckets: each category plain (full-size vehicles) and with the small suffix.
BUCKETS = tuple(b for name in CATEGORIES for b in (name, name + SMALL_SUFFIX))
