SELECT * RENAME (id AS audit_id) FROM audit
