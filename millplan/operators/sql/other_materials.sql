-- The materials that are filed under some group, and nowhere under strip.
SELECT material_id
FROM (SELECT material_id, material_group FROM stock UNION SELECT material_id, material_group FROM material_master)
WHERE regexp_matches(material_group, '[A-Za-z]')
GROUP BY ALL
HAVING count_if(regexp_full_match(material_group, '\W*IN\W*FITA\W*SLITTER\W*', 'i')) = 0
