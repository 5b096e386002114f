"""Schemas for the city input datasets."""

RESALES_SCHEMA = """
    resale_id bigint, month string, town string, flat_type string, block string, street_name string,
    storey_range string, floor_area_sqm double, flat_model string, lease_commence_date int,
    remaining_lease string, resale_price double, ingested_at timestamp_ntz
"""

RIDERSHIP_SCHEMA = """
    usage_id bigint, station_name string, station_code string, line_name string, line_color string,
    latitude double, longitude double, opening_year int, is_interchange int, year int, month int,
    tap_in_count bigint, tap_out_count bigint, peak_hour_pct double
"""

POPULATION_SCHEMA = """
    planning_area string, year int, age_group string, gender string, population_count bigint,
    density_per_sqkm double
"""

SCHOOLS_SCHEMA = """
    enrollment_id bigint, school_name string, school_type string, zone string, cluster string,
    address string, postal_code string, latitude double, longitude double, year int, level string,
    enrollment_count bigint, num_classes bigint, avg_class_size double
"""

ENERGY_SCHEMA = """
    year int, month int, sector string, energy_type string, consumption_gwh double,
    cost_million_sgd double, carbon_emission_tonnes double
"""

FEEDBACK_SCHEMA = "feedback_id bigint, module_name string, rating int, comment string, submitted_at timestamp_ntz"

EVENTS_SCHEMA = """
    event_id bigint, event_type string, source string, payload string, event_time timestamp_ntz, processed int
"""

FILES_SCHEMA = """
    file_id bigint, origin string, url string, file_name string, content_type string, target_table string,
    content binary, arrived_at timestamp_ntz
"""

RESPONSES_SCHEMA = """
    response_id bigint, url string, kind string, status_code int, content_type string, body string,
    fetched_at timestamp_ntz
"""

TEXTS_SCHEMA = "text_id bigint, text string, topic string, sentiment string"

IMAGES_SCHEMA = "image_id bigint, origin string, width int, height int, color_mode string, pixels binary"

UPLOADED_RESALES_SCHEMA = """
    month string, town string, flat_type string, street_name string, floor_area_sqm double,
    resale_price double
"""

# Input tables in a data directory.
INPUT_TABLE_SCHEMAS = {
    "resale_flats": RESALES_SCHEMA,
    "resale_resent": f"resend_id bigint, {RESALES_SCHEMA}",
    "station_usage": RIDERSHIP_SCHEMA,
    "area_population": POPULATION_SCHEMA,
    "school_enrollment": SCHOOLS_SCHEMA,
    "energy_usage": ENERGY_SCHEMA,
    "module_feedback": FEEDBACK_SCHEMA,
    "stream_events": EVENTS_SCHEMA,
    "data_files": FILES_SCHEMA,
    "web_responses": RESPONSES_SCHEMA,
    "city_texts": TEXTS_SCHEMA,
    "scene_images": IMAGES_SCHEMA,
}

# The six datasets that suppliers deliver as CSV files.
DELIVERY_SCHEMAS = {
    "resale": RESALES_SCHEMA,
    "ridership": RIDERSHIP_SCHEMA,
    "population": POPULATION_SCHEMA,
    "schools": SCHOOLS_SCHEMA,
    "energy": ENERGY_SCHEMA,
    "feedback": FEEDBACK_SCHEMA,
}
