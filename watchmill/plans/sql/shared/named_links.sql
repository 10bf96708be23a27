SELECT a.*, c.entry_name AS relationship_name
FROM associations a
LEFT JOIN code_lists c ON c.list_name = 'relationship' AND c.code = a.relationship_code::VARCHAR
