-- Allowed values of each regional-accounts request parameter.
WITH p AS (
    SELECT request_id, parameter_name,
           unnest(from_json(body, '{"BEAAPI": {"Results": {"ParamValue": [{"Key": "VARCHAR", "Desc": "VARCHAR"}]}}}').BEAAPI.Results.ParamValue) AS v
    FROM bea_parameter_values WHERE json_valid(body)
)
SELECT request_id, parameter_name, v.Key AS key, v.Desc AS description FROM p
