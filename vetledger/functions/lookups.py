"""Lookup values the standardizers and pricing rules match against.

These values must be exactly what clinics' practice-management exports use, so
they are stated here as plain data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import case_map

# Raw service-type codes (upper-cased) and their ledger category.
SERVICE_CATEGORIES = {
    "OV": "exam",
    "OP": "exam",
    "SX": "surgery",
    "TX": "dental",
    "DX": "dental",
    "VX": "vaccine",
    "LAB": "lab",
    "AI": "pharmacy",
    "AM": "pharmacy",
    "AS": "pharmacy",
    "DM": "pharmacy",
    "AX": "imaging",
    "MX": "emergency",
    "PX": "boarding",
    "RX": "other",
}

# Canadian provinces and territories: upper-cased names and codes to the two-letter code.
PROVINCES = {
    "ALBERTA": "AB", "AB": "AB",
    "BRITISH COLUMBIA": "BC", "BC": "BC",
    "SASKATCHEWAN": "SK", "SK": "SK",
    "MANITOBA": "MB", "MB": "MB",
    "ONTARIO": "ON", "ON": "ON",
    "QUEBEC": "QC", "QUÉBEC": "QC", "QC": "QC",
    "NEW BRUNSWICK": "NB", "NB": "NB",
    "NOVA SCOTIA": "NS", "NS": "NS",
    "PRINCE EDWARD ISLAND": "PE", "PE": "PE", "PEI": "PE",
    "NEWFOUNDLAND": "NL", "NEWFOUNDLAND AND LABRADOR": "NL", "NL": "NL",
    "NORTHWEST TERRITORIES": "NT", "NT": "NT",
    "YUKON": "YT", "YT": "YT",
    "NUNAVUT": "NU", "NU": "NU",
}

# Species synonyms (lower-cased) to their group.
SPECIES = {
    "canine": "Canine", "dog": "Canine", "dogs": "Canine",
    "feline": "Feline", "cat": "Feline", "cats": "Feline",
    "equine": "Equine", "horse": "Equine", "horses": "Equine",
    "avian": "Avian", "bird": "Avian", "birds": "Avian",
    "reptile": "Reptile", "lizard": "Reptile", "snake": "Reptile", "turtle": "Reptile",
    "lagomorph": "Lagomorph", "rabbit": "Lagomorph", "bunny": "Lagomorph",
    "ferret": "Mustelid",
    "rodent": "Rodent", "hamster": "Rodent", "guinea pig": "Rodent", "mouse": "Rodent", "rat": "Rodent",
    "bovine": "Bovine", "cow": "Bovine", "cattle": "Bovine",
    "porcine": "Porcine", "pig": "Porcine", "swine": "Porcine",
}

# Purchase-order units (lower-cased, trimmed) to their normalized name.
UNITS = {
    "ea": "ea", "each": "ea", "unit": "ea", "units": "ea", "cnt": "ea", "count": "ea",
    "tab": "tab", "tabs": "tab", "tablet": "tab", "tablets": "tab",
    "cap": "cap", "caps": "cap", "capsule": "cap", "capsules": "cap",
    "box": "box", "boxes": "box", "bx": "box",
    "bottle": "bottle", "bottles": "bottle", "btl": "bottle",
    "pack": "pack", "packs": "pack", "pkt": "pack",
    "dose": "dose", "doses": "dose",
    "vial": "vial", "vials": "vial",
    "tube": "tube", "tubes": "tube",
    "bag": "bag", "bags": "bag",
    "can": "can", "cans": "can",
    "kit": "kit", "kits": "kit",
    "pair": "pair", "pairs": "pair",
    "ml": "ml", "milliliter": "ml", "milliliters": "ml",
    "l": "l", "liter": "l", "liters": "l",
    "g": "g", "gram": "g", "grams": "g",
    "kg": "kg", "kilogram": "kg", "kilograms": "kg",
}

# Units whose quantities need a conversion before they can be stocked.
CONVERSION_UNITS = ("g", "kg", "ml", "l")

# Description words that mark a price-sensitive service; its catch-up is halved.
PRICE_SENSITIVE_WORDS = (
    "vaccine", "vaccin", "vacc", "neuter", "spay", "dental", "rabies", "heartworm", "dewormer",
    "flea", "tick", "wellness", "exam", "nail trim", "groom", "boarding", "bath", "microchip",
)

# Markers of an examination line in a description (case-sensitive).
EXAM_MARKERS = ("HC", "HEF")


def service_category(raw_type) -> Column:
    """Ledger category of a raw service-type code, matched trimmed and ignoring case."""
    t = F.trim(F.col(raw_type) if isinstance(raw_type, str) else raw_type)
    return F.when(t.isNull(), F.lit("other")).otherwise(case_map(F.upper(t), SERVICE_CATEGORIES, F.lower(t)))


def province_code(raw) -> Column:
    """Two-letter code of a Canadian province; other text upper-cased as given; null to ''."""
    r = F.col(raw) if isinstance(raw, str) else raw
    key = F.upper(F.trim(r))
    return F.when(r.isNull(), F.lit("")).otherwise(case_map(key, PROVINCES, F.upper(r)))


def species_group(raw) -> Column:
    """Species group of a free-text species; 'Unknown' when blank."""
    r = F.col(raw) if isinstance(raw, str) else raw
    t = F.trim(r)
    titled = F.array_join(
        F.transform(F.split(F.lower(t), " "), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substr(w, F.lit(2)))),
        " ",
    )
    return (
        F.when(t.isNull() | (F.length(t) == 0), F.lit("Unknown"))
        .otherwise(case_map(F.lower(t), SPECIES, titled))
    )


def unit_name(raw) -> Column:
    """Normalized purchase unit of a raw unit text, null when unknown."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return case_map(F.lower(F.trim(r)), UNITS, F.lit(None).cast("string"))
