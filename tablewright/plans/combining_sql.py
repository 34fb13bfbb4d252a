"""DuckDB reference queries for the union and join jobs."""

from tablewright.plans.inputs_sql import number

UNION_BATCHES = """
    SELECT 'listings' AS batch, * FROM listings
    UNION ALL BY NAME SELECT 'new_listings' AS batch, * FROM new_listings"""

MERGE_KEY_TO_INDEX = """
    SELECT row_id, seller_id, price, l.city AS city_x, seller_name, s.city AS city_y, rating
    FROM listings l LEFT JOIN sellers s USING (seller_id)"""

MERGE_ON_KEYS = """
    SELECT x.row_id AS row_id_x, y.row_id AS row_id_y, coalesce(x.ref_code, y.ref_code) AS ref_code,
           x.price AS price_x, y.price AS price_y, x.deal AS deal_x, y.deal AS deal_y
    FROM listings x FULL JOIN new_listings y ON x.ref_code IS NOT DISTINCT FROM y.ref_code"""

ATTACH_COLUMNS = """
    SELECT coalesce(d.doc_id, l.doc_id) AS doc_id, lang, n_chars, quality, toxic,
           CASE WHEN l.doc_id IS NULL THEN 'left' WHEN d.doc_id IS NULL THEN 'right' ELSE 'both' END AS found_in
    FROM documents d FULL JOIN labels l ON d.doc_id = l.doc_id"""

SHEET_OFFER_MERGE = f"""
    WITH offers AS (
        SELECT min(line_no) AS line_no, c0 AS ref_code, c3 AS agent, {number("c2")} AS offer
        FROM sheet_rows WHERE line_no > (SELECT min(line_no) FROM sheet_rows) GROUP BY c0, c1, c2, c3, c4)
    SELECT line_no, row_id, ref_code, agent, offer, price, seller_id, seller_name, s.city AS city_x, l.city AS city_y
    FROM offers JOIN listings l USING (ref_code) LEFT JOIN sellers s USING (seller_id)
    WHERE offer IS NOT NULL"""
