"""Constants shared by the jobs.

Values here decide results, so they are stated plainly.  Every job that uses
one also accepts it as a parameter.
"""

# Marker the warehouse uses for "no value" in text columns.
SENTINEL = "<null>"

# Root of the result site; relative download links resolve against it.
BASE_URL = "https://results.example.test/"

# Whole-cell tokens that a CSV reader with pandas defaults treats as missing.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Trimmed values that the warehouse standardises to the sentinel (case-sensitive).
NULL_LIKE = ("", "<null>", "None", "Null", "null", "none", "redacted", "Not Applicable")

# Accepted spellings of month dates in the catalog, tried in this order.
DATE_FORMATS = ("MMM-yyyy", "MMMM-yyyy", "MMM yyyy", "MMMM yyyy", "yyyy-MM", "yyyy-MM-dd", "M/d/yyyy")

# Sponsor names whose spelling with or without a trailing dot becomes "<name>.".
SPONSOR_ALIASES = ("Hollin Inc",)

# Download file types offered by a catalog, with the link column of each.
FILE_TYPES = ("HTML", "CSV", "TEXT", "PDF", "PS", "CONFIG")

# Catalog dump request, filled with the suite name.
CATALOG_DUMP_QUERY = "cgi-bin/results?conf={suite};op=dump;format=csvdump"

# Placeholders masked with the sentinel in the clean catalog (substring rule).
PLACEHOLDER_MASKS = {
    "peak_pointer_size": "Not Applicable",
    "cache_1st_level": "redacted",
    "cache_2nd_level": "redacted",
    "cache_3rd_level": "redacted",
}
