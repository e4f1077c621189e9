"""Lookup tables and reference data used for normalization."""

# Legal form abbreviations mapped to their expansions.
LEGAL_ABBREVIATIONS = {
    "pvt": "private",
    "ltd": "limited",
    "corp": "corporation",
    "inc": "incorporated",
    "co": "company",
    "pvtltd": "private limited",
}

# Legal suffixes to strip from the end of a name. Each entry is tried once, in order.
# Duplicates are intentional: they catch suffixes exposed by stripping earlier entries.
LEGAL_SUFFIXES = (
    "private limited",
    "incorporated",
    "corporation",
    "pvt ltd",
    "pvt ltd",
    "limited",
    "company",
    "private",
    "corp",
    "llc",
    "llp",
    "ltd",
    "corp",
    "inc",
    "pvt",
    "ltd",
    "inc",
    "llc",
    "llp",
    "co",
    "plc",
    "pvt",
    "co",
)

# Street and locality abbreviations mapped to their expansions.
ADDRESS_ABBREVIATIONS = {
    "rd": "road",
    "st": "street",
    "ave": "avenue",
    "blvd": "boulevard",
    "dr": "drive",
    "ln": "lane",
    "apt": "apartment",
    "bldg": "building",
    "fl": "floor",
    "flr": "floor",
    "nr": "near",
    "opp": "opposite",
    "sec": "sector",
    "soc": "society",
    "colny": "colony",
    "hwy": "highway",
    "mkt": "market",
    "indest": "industrial estate",
    "ind est": "industrial estate",
    "po": "post office",
    "dist": "district",
    "stn": "station",
    "jn": "junction",
    "crossg": "crossing",
    "appt": "apartments",
    "appts": "apartments",
    "ste": "suite",
}

# Country aliases mapped to their canonical names.
COUNTRY_ALIASES = {
    "usa": "united states",
    "us": "united states",
    "america": "united states",
    "in": "india",
    "bharat": "india",
    "fr": "france",
}

# (min, max) postal code digits by canonical country name, and the default for other countries.
POSTAL_DIGITS = {"india": (6, 6), "united states": (5, 5), "france": (5, 5)}
OTHER_POSTAL_DIGITS = (4, 6)

# Postal abbreviations for the 50 US states and the District of Columbia.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
    "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC"
).split()

# Indian states, followed by the larger union territories.
INDIAN_STATES = (
    "andhra pradesh",
    "arunachal pradesh",
    "assam",
    "bihar",
    "chhattisgarh",
    "goa",
    "gujarat",
    "haryana",
    "himachal pradesh",
    "jharkhand",
    "karnataka",
    "kerala",
    "madhya pradesh",
    "maharashtra",
    "manipur",
    "meghalaya",
    "mizoram",
    "nagaland",
    "odisha",
    "punjab",
    "rajasthan",
    "sikkim",
    "tamil nadu",
    "telangana",
    "tripura",
    "uttar pradesh",
    "uttarakhand",
    "west bengal",
    "delhi",
    "puducherry",
    "chandigarh",
    "jammu and kashmir",
    "ladakh",
)
