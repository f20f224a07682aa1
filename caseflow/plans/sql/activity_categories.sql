SELECT description, label, {category} AS category
FROM (SELECT description, coalesce(lower(regexp_replace(description, {trim}, '', 'g')), 'unknown_activity') AS label
      FROM (SELECT DISTINCT description FROM procedure_log))
