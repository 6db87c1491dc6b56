-- One row per sales tab and field, with the field's position (a number) or heading.
WITH layouts (sheet, line, is_strict, places) AS (
    VALUES
    ('Sức khỏe', 'BHSK', false, '26|37|44|43|25|45|30|2|3|9|27|28|1|38|11|16|'),
    ('Thông tin cấp Bảo hiểm xe máy', 'BHXM', false, '0|18|17|20|9|22|23|5|||11|12|||||2'),
    ('BHYT/BHXH', 'BHYT/BHXH', false,
     'Ngày duyệt|Code sales|Sản phẩm|Đối tác NBH|Phí Bảo hiểm|Channel|Mã tờ khai|Họ tên NĐBH|Ngày sinh|'
     || 'Họ tên BMBH|Ngày bắt đầu|Ngày kết thúc|STT||Ngày sinh NMBH'),
    ('Bao hiem oto', 'BHOTO', true,
     'Ngày thanh toán|Code sale|Chương trình|Đối tác nhà bảo hiểm|Số tiền|Channel|Số GCN|Tên khách hàng|||'
     || 'Ngày bắt đầu hiệu lực|Ngày kết thúc hiệu lực|||||Biển số'),
    ('Du lịch', 'BHDL', true,
     'Ngày thanh toán|Tên sale|Sản phẩm|Đối tác nhà BH|Phí bảo hiểm|Channel|Số hợp đồng|Họ Và Tên'),
    ('Trách nhiệm sản phẩm', 'TNDS', true,
     'Ngày thanh toán|Code sale|Sản phẩm|Nhà Bảo hiểm|Phí Bảo hiểm|Channel'),
    ('Bảo hiểm rủi ro', 'BHRR', true,
     'Ngày thanh toán|Code sale|Sản phẩm|Đối tác nhà bảo hiểm|Số tiền thanh toán|Channel|Mã hợp đồng|'
     || 'Tên khách hàng|||Ngày bắt đầu|Ngày kết thúc')
), spread AS (
    SELECT sheet, line, is_strict, unnest(string_split(places, '|')) AS place,
           unnest(['paid_date', 'seller_ref', 'product', 'provider', 'amount', 'sale_channel', 'contract_no',
                   'insured_name', 'insured_dob', 'buyer_name', 'start_date', 'end_date', 'seq_no',
                   'customer_phone', 'buyer_dob', 'plan', 'plate']) AS field
    FROM layouts
)
SELECT sheet, line, is_strict, field, place AS heading, try_cast(place AS integer) AS fixed_position
FROM spread
WHERE place <> ''
