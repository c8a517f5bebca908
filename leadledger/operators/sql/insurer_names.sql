-- The label of each known insurer code.
SELECT * FROM (VALUES
    ('AXA', 'AXA손해보험'),
    ('CARROT', '캐롯손해보험'),
    ('DB', 'DB손해보험'),
    ('HANA', '하나손해보험'),
    ('HANHWA', '한화손해보험'),
    ('HEUNGKUK', '흥국화재'),
    ('HYUNDAI', '현대해상'),
    ('KB', 'KB손해보험'),
    ('LOTTE', '롯데손해보험'),
    ('MERITZ', '메리츠화재'),
    ('SAMSUNG', '삼성화재')
) AS known(code, label)
