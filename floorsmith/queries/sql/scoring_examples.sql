SELECT date, adunit, day, hour, '| ' || array_to_string(codes, ' ') AS example
FROM encoded WHERE kind = 'request'
