-- The body if it is a JSON object, and otherwise null.
CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END
