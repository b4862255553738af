-- Reference result of exploding the results arrays of the envelope documents, in DuckDB SQL.
SELECT unnest(results) AS result FROM export_pages
