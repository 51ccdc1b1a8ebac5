-- Each prediction's stripped code checked against the 27 accepted codes.
SELECT nwo, agent, predicted_naics,
       coalesce(regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN (
           '11', '21', '22', '23', '31', '32', '33', '31-33', '42', '44', '45', '44-45', '48', '49', '48-49',
           '51', '52', '53', '54', '55', '56', '61', '62', '71', '72', '81', '92'), false) AS is_valid
FROM predictions
