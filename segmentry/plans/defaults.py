"""Default parameters of the jobs.

Every job takes these as keyword arguments; the defaults describe the
market the jobs were written for: four carriers, one of them the client
("focal") carrier, two campaign cities, and the list spellings used by
the churn and campaign lists.
"""

# Carrier names as they appear in connection records, client first.
CARRIERS = ("Nimbus/Tel", "Kestrel/Link", "Orbita", "Lumen")
FOCAL = "Nimbus/Tel"
# Short lower-case spellings used by the churn list.
FOCAL_LIST_NAME = "nimbus"
COMPETITOR_LIST_NAMES = ("kestrel", "orbita", "lumen")
# Placeholder a Wi-Fi record carries instead of a carrier name.
NO_CARRIER = "NaN"
CELLULAR = "Cellular"

# Top-level category and life stage that define the gamer and working
# adult segments.
GAMES = "Games"
WORKING_ADULTS = "Working Adults"

# Predicted age bands, and the bands that make up "aged 18-49".
AGE_BANDS = ("18-24", "25-34", "35-49", "50+")
ADULT_18_49 = ("18-24", "25-34", "35-49")

# Main campaign city and second district.
CITY = "Alderport"
SECOND_CITY = "Veyrane"

# Handset price threshold for the premium segment, in the price column's unit.
PREMIUM_PRICE = 550.0
# Handset name prefixes on the client's list.
LISTED_HANDSET_PREFIXES = ("Zentri ", "Pexa ")

# Advertising id of every device with ad tracking switched off.
SHARED_ID = "00000000-0000-0000-0000-000000000000"
