-- The bronze rows of the three feeds, taken from the raw tables. The first cycle is a backfill.
movements_text AS (FROM movements_raw),
shipments_text AS (FROM shipments_raw),
customs_text AS (FROM customs_raw),
first_cycle AS (SELECT true AS backfills)
