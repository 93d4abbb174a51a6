"""Event schemas for the landing area and the stored table."""

from collections.abc import Mapping

SESSION_START = "session_start"
LEVEL_COMPLETE = "level_complete"
PURCHASE = "purchase_made"
POWERUP = "powerup_used"
AD = "ad_watched"

# Accepted values for the enumerated columns.
EVENT_TYPES = (SESSION_START, LEVEL_COMPLETE, PURCHASE, POWERUP, AD)
SEGMENTS = ("casual", "mid-core", "whale", "churned")
PLATFORMS = ("iOS", "Android", "web")
VARIANTS = ("control", "treatment")
CONTROL, TREATMENT = VARIANTS

# Events missing any of these columns cannot be attributed and are not loaded.
IDENTITY_COLUMNS = ("event_id", "user_id", "session_id", "event_timestamp")

# User attributes sent with every event. Any of them can change, even within a session.
USER_ATTRIBUTES = (
    "segment_id",
    "ab_test_group",
    "country_code",
    "platform",
    "device_type",
)

EVENT_PARTITIONS = ("event_date", "event_type")

# Columns common to all events, with their Spark SQL types.
SHARED_COLUMNS = {
    "event_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "ingestion_timestamp": "timestamp",
    "event_date": "date",
    "session_id": "string",
    "user_id": "string",
    "device_type": "string",
    "platform": "string",
    "country_code": "string",
    "app_version": "string",
    "os_version": "string",
    "segment_id": "string",
    "ab_test_group": "string",
}

# Additional columns for each event type.
COLUMNS_BY_TYPE = {
    SESSION_START: {
        "session_number": "int",
        "days_since_install": "int",
        "days_since_last_session": "int",
        "acquisition_source": "string",
        "acquisition_campaign_id": "string",
        "player_level": "int",
        "in_game_currency_balance": "int",
        "lifetime_spend_usd": "double",
        "is_payer": "boolean",
        "install_date": "string",
        "connection_type": "string",
    },
    LEVEL_COMPLETE: {
        "level_id": "string",
        "level_number": "int",
        "attempt_number": "int",
        "time_to_complete_seconds": "int",
        "score": "int",
        "stars_earned": "int",
        "boosters_used": "array<string>",
        "boosters_purchased_mid_level": "boolean",
        "coins_earned": "int",
        "xp_earned": "int",
        "player_level_before": "int",
        "player_level_after": "int",
        "difficulty_modifier": "string",
    },
    PURCHASE: {
        "transaction_id": "string",
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
        "price_usd": "double",
        "price_local_currency": "double",
        "local_currency_code": "string",
        "payment_method": "string",
        "is_first_purchase": "boolean",
        "purchase_context": "string",
        "discount_applied": "boolean",
        "discount_percentage": "double",
        "promo_id": "string",
        "in_game_currency_before": "int",
        "in_game_currency_after": "int",
        "lifetime_purchase_count": "int",
    },
    POWERUP: {
        "powerup_id": "string",
        "powerup_name": "string",
        "powerup_source": "string",
        "powerup_cost_coins": "int",
        "level_id": "string",
        "level_attempt_number": "int",
        "used_at_seconds": "int",
        "outcome_after_use": "string",
        "inventory_before": "int",
        "inventory_after": "int",
        "is_ab_test_powerup": "boolean",
    },
    AD: {
        "ad_id": "string",
        "ad_network": "string",
        "ad_format": "string",
        "ad_duration_seconds": "int",
        "watch_duration_seconds": "int",
        "completed": "boolean",
        "reward_granted": "boolean",
        "reward_type": "string",
        "reward_value": "int",
        "placement_context": "string",
        "is_opted_in": "boolean",
        "revenue_usd": "double",
        "currency_before": "int",
        "currency_after": "int",
    },
}

# Wide event schema, in stored column order. Columns of other event types are null.
EVENT_COLUMNS = SHARED_COLUMNS | {
    name: sql_type
    for columns in COLUMNS_BY_TYPE.values()
    for name, sql_type in columns.items()
}

# Producers send timestamps as strings and nullable integers as doubles, and omit `event_date`.
_RAW_TYPES = {"timestamp": "string", "int": "double"}
RAW_COLUMNS = {
    name: _RAW_TYPES.get(sql_type, sql_type)
    for name, sql_type in EVENT_COLUMNS.items()
    if name != "event_date"
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
