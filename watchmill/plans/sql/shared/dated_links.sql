SELECT 'public_figure_links' AS table_name, 'PERSON' AS owner_type, * FROM public_figure_links
UNION ALL
SELECT 'special_entity_links', 'ENTITY', * FROM special_entity_links
