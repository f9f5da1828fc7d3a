WITH RECURSIVE listings AS (
    SELECT DISTINCT provider_npi, phone FROM provider_locations ANTI JOIN flagged_npis USING (provider_npi)
), links AS (
    SELECT a.provider_npi, b.provider_npi AS neighbour FROM listings a JOIN listings b USING (phone)
), reach AS (
    SELECT DISTINCT provider_npi AS origin, provider_npi FROM listings
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (provider_npi)
)
SELECT origin AS provider_npi, min(reach.provider_npi) AS network_id, count(*) AS network_size
FROM reach
GROUP BY origin
