-- The last day of the period in the column `period_label`, or null.
last_day(make_date(
    nullif(try_cast(regexp_extract(period_label, '^([0-9]{4})年', 1) AS INTEGER), 0),
    CASE WHEN contains(period_label, '季')
        THEN 3 * list_position(
            ['一', '二', '三', '四'], regexp_extract(period_label, '(?s)^.{5}(.*)季', 1))
        ELSE 6 * list_position(['中', '年'], regexp_extract(period_label, '(?s)^.{5}(.*)报', 1))
    END,
    1
))
