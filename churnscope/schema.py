"""Column names, types and page vocabulary of the listening-event log."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the parsed event history, in table order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("item_in_session", T.IntegerType()),
        T.StructField("page", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("registration", T.LongType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

USER = "user_id"
SESSION = "session_id"
TS = "ts"
ITEM = "item_in_session"
PAGE = "page"
LEVEL = "level"
ARTIST = "artist"
GENDER = "gender"

# The 22 page (event) names the service logs.
PAGES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Home",
    "About",
    "Help",
    "Settings",
    "Save Settings",
    "Upgrade",
    "Downgrade",
    "Error",
    "Logout",
    "Submit Upgrade",
    "Submit Downgrade",
    "Cancel",
    "Cancellation Confirmation",
    "Login",
    "Register",
    "Submit Registration",
)

CANCEL_PAGE = "Cancellation Confirmation"
SONG_PAGE = "NextSong"

# Per-session averages of page counts: (feature column, page), in matrix order.
SESSION_PAGE_FEATURES = (
    ("avg_playlist_adds", "Add to Playlist"),
    ("avg_friend_adds", "Add Friend"),
    ("avg_adverts", "Roll Advert"),
)
SESSION_PAGE_FEATURES_AFTER_ARTISTS = (
    ("avg_songs", "NextSong"),
    ("avg_thumbs_down", "Thumbs Down"),
    ("avg_thumbs_up", "Thumbs Up"),
    ("avg_settings_saves", "Save Settings"),
    ("avg_about_views", "About"),
    ("avg_help_views", "Help"),
    ("avg_home_views", "Home"),
    ("avg_settings_views", "Settings"),
    ("avg_upgrade_views", "Upgrade"),
    ("avg_errors", "Error"),
    ("avg_downgrade_views", "Downgrade"),
)
# Lifetime page counts: (feature column, page).
USER_PAGE_COUNTS = (
    ("n_downgrades", "Submit Downgrade"),
    ("n_upgrades", "Submit Upgrade"),
)

# Column order of the per-user feature matrix.
FEATURE_MATRIX_COLUMNS = (
    ["user_id", "churned"]
    + [c for c, _ in SESSION_PAGE_FEATURES]
    + ["avg_artists"]
    + [c for c, _ in SESSION_PAGE_FEATURES_AFTER_ARTISTS]
    + ["n_level_changes"]
    + [c for c, _ in USER_PAGE_COUNTS]
    + ["gender"]
)
AVG_FEATURES = [c for c in FEATURE_MATRIX_COLUMNS if c.startswith("avg_")]
COUNT_FEATURES = ["n_level_changes", "n_downgrades", "n_upgrades"]
# The 18 numeric features, in the order models consume them.
MODEL_NUMERIC_FEATURES = COUNT_FEATURES + AVG_FEATURES
# Numeric features in stored-table order.
NUMERIC_FEATURES_TABLE_ORDER = AVG_FEATURES + COUNT_FEATURES
