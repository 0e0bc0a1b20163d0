-- Stage durations centred by their mean and scaled by their sample deviation.
WITH s AS (
    SELECT avg(days_in_01) AS m_days_in_01, stddev_samp(days_in_01) AS s_days_in_01,
           avg(days_in_02) AS m_days_in_02, stddev_samp(days_in_02) AS s_days_in_02,
           avg(days_in_03) AS m_days_in_03, stddev_samp(days_in_03) AS s_days_in_03,
           avg(days_in_04) AS m_days_in_04, stddev_samp(days_in_04) AS s_days_in_04,
           avg(days_in_04a) AS m_days_in_04a, stddev_samp(days_in_04a) AS s_days_in_04a,
           avg(days_in_04b) AS m_days_in_04b, stddev_samp(days_in_04b) AS s_days_in_04b,
           avg(days_in_05) AS m_days_in_05, stddev_samp(days_in_05) AS s_days_in_05,
           avg(days_in_current_stage) AS m_days_in_current_stage, stddev_samp(days_in_current_stage) AS s_days_in_current_stage
    FROM opportunities
)
SELECT opp_id,
       CAST(CASE WHEN s_days_in_01 > 0 THEN (days_in_01 - m_days_in_01) / s_days_in_01 END AS DOUBLE) AS days_in_01,
       CAST(CASE WHEN s_days_in_02 > 0 THEN (days_in_02 - m_days_in_02) / s_days_in_02 END AS DOUBLE) AS days_in_02,
       CAST(CASE WHEN s_days_in_03 > 0 THEN (days_in_03 - m_days_in_03) / s_days_in_03 END AS DOUBLE) AS days_in_03,
       CAST(CASE WHEN s_days_in_04 > 0 THEN (days_in_04 - m_days_in_04) / s_days_in_04 END AS DOUBLE) AS days_in_04,
       CAST(CASE WHEN s_days_in_04a > 0 THEN (days_in_04a - m_days_in_04a) / s_days_in_04a END AS DOUBLE) AS days_in_04a,
       CAST(CASE WHEN s_days_in_04b > 0 THEN (days_in_04b - m_days_in_04b) / s_days_in_04b END AS DOUBLE) AS days_in_04b,
       CAST(CASE WHEN s_days_in_05 > 0 THEN (days_in_05 - m_days_in_05) / s_days_in_05 END AS DOUBLE) AS days_in_05,
       CAST(CASE WHEN s_days_in_current_stage > 0 THEN (days_in_current_stage - m_days_in_current_stage) / s_days_in_current_stage END AS DOUBLE) AS days_in_current_stage
FROM opportunities, s
