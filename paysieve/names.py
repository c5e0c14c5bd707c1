"""Column names and constant values shared across the library."""

KEY = "transactionid"
LABEL = "isfraud"
TIME = "transactiondt"
AMOUNT = "transactionamt"

DELIVERY_ID = "delivery_id"
RECEIVED_TIME = "receiveddt"

SCORER = "scorer"
SCORE = "score"

FEATURES = "features"
FOLD = "fold"
PROBABILITY = "probability"

ORIGIN = "origin"
TRAIN = "train"
TEST = "test"

SPLIT = "split"
FIT = "fit"
VALIDATION = "validation"

# Metadata and label columns accompany every payment but do not describe it, so they are never used as features.
NON_FEATURE_COLUMNS = (ORIGIN, SPLIT, KEY, LABEL)
