SELECT case_id, (('0x' || substr(md5('42:' || case_id), 1, 8))::UBIGINT % 100) < 20 AS is_validation
FROM case_summary
